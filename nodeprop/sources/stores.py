"""Output tables, stored as plain partitioned Parquet that any reader can open."""

import hashlib
import json
import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    current_timestamp,
    lit,
    pandas_udf,
    regexp_replace,
    sha2,
    substring,
)

from nodeprop.functions.integers import ceil_div
from nodeprop.operators.numbering import with_sorted_position
from nodeprop.sources.files import Folder
from nodeprop.sources.tables import SCHEMAS
from nodeprop.sources.workspace import checkpoint_with_metrics

# Directory names combine a sanitized prefix with a hash of the full name, so names that differ
# only in case or Unicode characters do not collide on any file system.
_UNSAFE_CHARS_PATTERN = "[^A-Za-z0-9_]+"
_PREFIX_LENGTH = 40
_DIGEST_LENGTH = 16

# Maximum number of score rows per partition (about 100 MB).
RANGE_ROWS = 2**20
_MIN_NODE_IDX = -(2**63)


def folder_name(name: str) -> str:
    prefix = re.sub(_UNSAFE_CHARS_PATTERN, "-", name)[:_PREFIX_LENGTH]
    return f"{prefix}-{hashlib.sha256(name.encode()).hexdigest()[:_DIGEST_LENGTH]}"


def folder_name_column(col_name: str) -> Column:
    """Return the column expression equivalent of `folder_name` for `col_name`."""
    prefix = substring(
        regexp_replace(col_name, _UNSAFE_CHARS_PATTERN, "-"), 1, _PREFIX_LENGTH
    )
    return concat_ws("-", prefix, substring(sha2(col_name, 256), 1, _DIGEST_LENGTH))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


class PartitionedTable:
    """A table that is updated by overwriting only the affected partitions.

    The partition column `partition_by` is derived from each row using `partition_expr`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str,
        partition_expr: Column,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = partition_by
        self._partition_of = partition_expr
        self._levels = [partition_by]
        self._schema = f"{schema}, {partition_by} string"
        self._staging = Folder(spark, f"{self.folder.path}.staging")

    def read(self) -> DataFrame:
        return self._stored().drop(*self._levels)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of `df` map to."""
        partition = concat_ws("/", *self._levels)
        touched = self._partitioned(df).select(partition).distinct().collect()
        return (
            self._stored()
            .where(partition.isin([row[0] for row in touched]))
            .drop(*self._levels)
        )

    def initialize(self, df: DataFrame) -> None:
        """Write `df` as the initial data, unless the table is already initialized."""
        if not self.folder.has("_INITIALIZED"):
            self.replace_partitions(df)
            self.folder.mark("_INITIALIZED")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions that the rows of `df` map to."""
        self._publish(self._partitioned(df))

    def upsert(self, changes: DataFrame, keys: list[str]) -> None:
        """Upsert `changes` into the table on `keys`; `changes` is evaluated more than once.

        Overwriting partitions is not atomic, so the merged data is staged first. After a crash,
        the next upsert completes the overwrite. Call `recover` before deriving changes from the
        table itself.
        """
        self.recover()
        if changes.isEmpty():
            return
        unchanged = self.read_around(changes).join(
            changes.select(*keys), keys, "left_anti"
        )
        merged = self._laid_out(unchanged.unionByName(changes))
        stage = self._staging.add_folder("merge")
        rebalanced = merged.hint("rebalance", *self._levels)
        rebalanced.write.mode("append").parquet(self._staging.child(stage))
        self._staging.mark(f"{stage}/_STAGED")
        self._publish_stage(stage)
        self._staging.remove(stage)

    def recover(self) -> None:
        """Complete any upsert that was interrupted after staging its data."""
        for stage in self._staging.names():
            if self._staging.has(f"{stage}/_STAGED") and not self._staging.has(
                f"{stage}/_DONE"
            ):
                self._publish_stage(stage)

    def _stored(self) -> DataFrame:
        if not self.folder.exists():
            return self.spark.createDataFrame([], self._schema).limit(0)
        return self.spark.read.schema(self._schema).parquet(self.folder.path)

    def _partitioned(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partition_by, self._partition_of.cast("string"))

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Add partition columns for a write; `df` holds the full new contents of its partitions."""
        return self._partitioned(df)

    def _publish(self, df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self._levels).parquet(self.folder.path)

    def _publish_stage(self, stage: str) -> None:
        self._publish(
            self.spark.read.schema(self._schema).parquet(self._staging.child(stage))
        )
        self._staging.mark(f"{stage}/_DONE")


class NamedStore(PartitionedTable):
    """A table with one partition for each value of `name_column`, such as a run or a variant."""

    def __init__(self, spark: SparkSession, path: str, schema: str, name_column: str):
        super().__init__(
            spark, path, schema, f"{name_column}_key", folder_name_column(name_column)
        )
        self.name_column = name_column

    def select(self, *names: str) -> DataFrame:
        """Read the rows stored under `names`, pruning all other partitions."""
        partition_filter = col(self.partition_by).isin(
            [folder_name(name) for name in names]
        )
        return self._stored().where(partition_filter).drop(*self._levels)

    def publish(self, name: str, df: DataFrame, options: dict | None = None) -> None:
        """Overwrite the partition for `name` with `df`, leaving other partitions unchanged."""
        self._replace(name, df.withColumn(self.name_column, lit(name)))
        self.folder.mark(
            f"{self._partition(name)}/_SUCCESS", json.dumps(options or {}).encode()
        )

    def is_published(self, name: str) -> bool:
        """Return whether `publish` completed for `name`."""
        return self.folder.has(f"{self._partition(name)}/_SUCCESS")

    def published_options(self, name: str) -> dict:
        """Return the options used to produce the rows for `name`, as recorded by `publish`."""
        return json.loads(self.folder.read(f"{self._partition(name)}/_SUCCESS") or "{}")

    def _partition(self, name: str) -> str:
        return f"{self.partition_by}={folder_name(name)}"

    def _replace(self, name: str, df: DataFrame) -> None:
        observation = Observation()
        self.replace_partitions(df.observe(observation, count("*").alias("n_rows")))
        if not observation.get["n_rows"]:
            df.limit(0).write.mode("overwrite").parquet(
                self.folder.child(self._partition(name))
            )


class ScoreStore(NamedStore):
    """Scores partitioned by run and node_idx range; an upsert rewrites only the affected ranges.

    Each range partition is keyed by its lower bound, `first_node`. A partition that exceeds
    `range_rows` is split evenly on write, and the first split keeps the original key.
    """

    def __init__(self, spark: SparkSession, path: str, range_rows: int = RANGE_ROWS):
        super().__init__(spark, path, SCHEMAS["run_logits"], "run_name")
        self._range_rows = range_rows
        self._levels.append("first_node")
        self._schema += ", first_node string"

    def _partitioned(self, df: DataFrame) -> DataFrame:
        return _assign_range_partitions(super()._partitioned(df), self._stored_cuts())

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return self._cut_to_size(super()._partitioned(df), self._stored_cuts())

    def _stored_cuts(self) -> list[tuple[str, int]]:
        """List stored range boundaries as (run key, first node), excluding each run's first."""
        run_dirs = [
            name for name in self.folder.names() if name.startswith(self.partition_by)
        ]
        return [
            (run_dir.partition("=")[2], int(range_dir.partition("=")[2]))
            for run_dir in run_dirs
            for range_dir in Folder(self.spark, self.folder.child(run_dir)).names()
            if range_dir.startswith("first_node=")
            and range_dir != f"first_node={_MIN_NODE_IDX}"
        ]

    def _cut_to_size(self, keyed: DataFrame, cuts: list[tuple[str, int]]) -> DataFrame:
        partitioned = _assign_range_partitions(keyed, cuts)
        sizes = (
            partitioned.groupBy(*self._levels)
            .count()
            .where(col("count") > self._range_rows)
        )
        if not (oversized := sizes.toArrow()):
            return partitioned
        # Safe to collect: these results have one row per partition, like Spark's own table listing.
        nodes = partitioned.join(
            broadcast(self.spark.createDataFrame(oversized)), self._levels
        )
        ranked = with_sorted_position(
            nodes[["node_idx", *sizes.columns]], ["node_idx"], self._levels
        )
        rows_per_split = ceil(col("count") / ceil_div(col("count"), self._range_rows))
        bounds = ranked.where(
            (col("position") > 0) & (col("position") % rows_per_split == 0)
        )
        return _assign_range_partitions(
            keyed, cuts + bounds.select(self.partition_by, "node_idx").collect()
        )

    def _replace(self, name: str, df: DataFrame) -> None:
        # Materialize first: the overwrite deletes the old partitions before writing the new ones.
        df, metrics = checkpoint_with_metrics(df, n_rows=count("*"))
        self.recover()
        keyed = super()._partitioned(df)
        path = self.folder.child(self._partition(name))
        partitioner = (
            self._cut_to_size
            if metrics["n_rows"] > self._range_rows
            else _assign_range_partitions
        )
        partitioned = (
            partitioner(keyed, [])
            .drop(self.partition_by)
            .hint("rebalance", "first_node")
        )
        writer = partitioned.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("first_node").parquet(path)
        if not metrics["n_rows"]:
            df.write.parquet(f"{path}/first_node={_MIN_NODE_IDX}")


def _assign_range_partitions(
    scores: DataFrame, cuts: list[tuple[str, int]]
) -> DataFrame:
    """Add `first_node`, the run's largest range boundary that is at most node_idx."""
    bounds_by_run = pd.DataFrame(cuts, columns=["run", "node"]).groupby("run")["node"]
    bounds = {
        run: np.append(_MIN_NODE_IDX, np.sort(nodes)) for run, nodes in bounds_by_run
    }

    @pandas_udf("bigint")
    def find_range_start(runs: pd.Series, nodes: pd.Series) -> pd.Series:
        starts = np.full(len(nodes), _MIN_NODE_IDX)
        for run, idx in runs.groupby(runs).indices.items():
            if run in bounds:
                starts[idx] = bounds[run][
                    bounds[run].searchsorted(nodes.iloc[idx], "right") - 1
                ]
        return pd.Series(starts)

    first_node = (
        find_range_start("run_name_key", "node_idx") if cuts else lit(_MIN_NODE_IDX)
    )
    return scores.withColumn("first_node", first_node.cast("string"))


def embedding_store(spark: SparkSession, out_dir: str) -> NamedStore:
    """Return the store of structural embeddings by variant, with the `paper_embeddings` schema."""
    path = f"{out_dir}/paper_embeddings.parquet"
    return NamedStore(spark, path, SCHEMAS["paper_embeddings"], "variant")


def logits_store(
    spark: SparkSession, out_dir: str, table: str = "run_logits"
) -> ScoreStore:
    """Return the store of class logits by run, with the `run_logits` schema."""
    return ScoreStore(spark, f"{out_dir}/{table}.parquet")


def publish_logits(store: NamedStore, run_name: str, scores: DataFrame) -> None:
    """Publish (node_idx, logits) under `run_name`, with the current timestamp as `written_at`."""
    logits = col("logits").cast("array<float>")
    timestamped = scores.select(
        "node_idx", logits, current_timestamp().alias("written_at")
    )
    store.publish(run_name, timestamped)
