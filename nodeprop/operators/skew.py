"""Skew-aware joins and row expansion for data where one key holds a large share of all rows."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from nodeprop.functions.draws import RANDOM_BITS
from nodeprop.functions.integers import ceil_div
from nodeprop.session import (
    get_default_parallelism,
    get_hot_key_rows,
    get_shuffle_partitions,
)
from nodeprop.sources.workspace import checkpoint

# Cap the number of salted keys so the hot key table can be broadcast. Any other key holds less
# than 1 / MAX_HOT_KEYS of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000
MAX_SALT_BUCKETS = 10_000

# Maximum tasks per core; more would only fragment the shuffle.
MAX_WAVES = 16


def fits_broadcast(df: DataFrame, n_bytes: int | None = None) -> bool:
    """Return whether `n_bytes` (default: Spark's estimate) is within the broadcast threshold."""
    if n_bytes is None:
        n_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return n_bytes <= conf.autoBroadcastJoinThreshold()


class HotKeys:
    """A table's hot keys and the number of salt buckets for each.

    If `counted` is true, `df` is pre-aggregated to one row per key, with a `count` column.
    `piece_rows` lowers the session's target rows per bucket, for rows that are costly to process.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: list[str],
        counted: bool = False,
        piece_rows: float = math.inf,
    ):
        threshold = min(get_hot_key_rows(df.sparkSession), piece_rows)
        counts = (df if counted else df.groupBy(*keys).count()).filter(
            col("count") > threshold
        )
        n_buckets = least(ceil_div(col("count"), threshold), lit(MAX_SALT_BUCKETS))
        top_keys = counts.orderBy(desc("count"), *keys).limit(MAX_HOT_KEYS)
        self.keys = keys
        self._pieces: pa.Table = top_keys.select(
            *keys, n_buckets.alias("_pieces")
        ).toArrow()

    def __bool__(self) -> bool:
        return self._pieces.num_rows > 0

    def mark(self, df: DataFrame) -> DataFrame:
        """Add an `is_hot` flag that is true for rows with a hot key."""
        is_hot = col("_pieces").isNotNull()
        return self._with_pieces(df).withColumn("is_hot", is_hot).drop("_pieces")

    def salt(self, df: DataFrame) -> DataFrame:
        """Add `_salt`, distributing each hot key's rows across its buckets by row hash."""
        bucket = when(col("_pieces") > 1, pmod(xxhash64(*df.columns), "_pieces"))
        return (
            self._with_pieces(df)
            .withColumn("_salt", bucket.otherwise(0))
            .drop("_pieces")
        )

    def cut_in_order(self, df: DataFrame, random_value: Column) -> DataFrame:
        """Like `salt`, but range-partition the rows on a `random_bits` value.

        Sorting by bucket and `random_value` gives the same order for any number of buckets.
        """
        high_bits = shiftright(random_value, RANDOM_BITS - 32)
        bucket = shiftright(high_bits * coalesce("_pieces", lit(1)), 32)
        return self._with_pieces(df).withColumn("_salt", bucket).drop("_pieces")

    def copy_to_pieces(self, df: DataFrame) -> DataFrame:
        """Add `_salt`, replicating each hot key's rows once per salt bucket."""
        all_buckets = explode(sequence(lit(0), coalesce("_pieces", lit(1)) - 1))
        return self._with_pieces(df).withColumn("_salt", all_buckets).drop("_pieces")

    def join(
        self, facts: DataFrame, dimension: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Run a salted join, replicating each hot key's dimension row to all of its buckets."""
        if not self:
            return facts.join(dimension, self.keys, how)
        replicated = self.copy_to_pieces(dimension)
        return (
            self.salt(facts).join(replicated, [*self.keys, "_salt"], how).drop("_salt")
        )

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        bucket_counts = df.sparkSession.createDataFrame(self._pieces)
        return df.join(broadcast(bucket_counts), self.keys, "left")


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str = "inner",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join skewed `facts` with a `dimension` that has one row per key.

    A small dimension is broadcast. Otherwise hot keys are detected and salted. Detection uses
    `profile`, a table with the same skew that is cheap to read; without one, `facts` is
    checkpointed first to avoid computing it twice. `how` is inner, left, left_semi or left_anti.
    """
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), keys, how)
    if profile is None:
        facts = profile = checkpoint(facts)
    return HotKeys(profile, keys).join(facts, dimension, how)


def skew_join_wide(
    facts: DataFrame, dimension: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Like `skew_join`, but for wide, materialized `facts`, which are not checkpointed or sorted.

    The narrow dimension is the build side of a hash join, so fact rows stream without spilling.
    """
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), keys, how)
    if not (hot_keys := HotKeys(facts, keys)):
        return facts.join(dimension.hint("shuffle_hash"), keys, how)
    replicated = hot_keys.copy_to_pieces(dimension).hint("shuffle_hash")
    return hot_keys.salt(facts).join(replicated, [*keys, "_salt"], how).drop("_salt")


def repartition_round_robin(df: DataFrame, group_col: str, n_groups: int) -> DataFrame:
    """Assign groups to partitions round-robin. `group_col` holds group ids below `n_groups`.

    Hash partitioning so few keys would leave some tasks with several groups and others with none.
    """
    spark = df.sparkSession
    n_tasks = min(
        n_groups,
        MAX_WAVES * max(get_default_parallelism(spark), get_shuffle_partitions(spark)),
    )
    # Re-alias the columns so that two groupings with shared lineage can be cogrouped.
    return df.toDF(*df.columns).repartitionById(n_tasks, group_col)


def group_round_robin(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by a column of ids below `n_groups`, distributing the groups evenly across tasks."""
    return repartition_round_robin(df, group_col, n_groups).groupBy(group_col)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by the value in `count_col`, adding a zero-based `copy` index.

    Rows with very high counts are first split into chunks that are exploded by different tasks.
    """
    chunk_size = get_hot_key_rows(df.sparkSession)
    count, start = col(count_col), col("_first")
    regular_rows = df.filter(count <= chunk_size).withColumn(
        "_first", lit(0).cast("long")
    )
    chunk_starts = explode(sequence(lit(0), count - 1, lit(chunk_size)))
    hot_rows = df.filter(count > chunk_size).withColumn("_first", chunk_starts)
    chunks = regular_rows.unionByName(hot_rows.repartition(*hot_rows.columns))
    copy_index = explode(sequence(start, least(start + chunk_size, count) - 1))
    return chunks.withColumn("copy", copy_index).drop("_first", count_col)
