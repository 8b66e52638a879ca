"""Row numbers and running totals that scale to groups of any size.

A plain window function sorts a whole group in one task. Here each group is split into ordered
buckets, which are accumulated independently and then offset by the total of the preceding buckets.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from nodeprop.functions.draws import RANDOM_BITS, random_bits
from nodeprop.operators.skew import HotKeys
from nodeprop.session import get_hot_key_rows, get_shuffle_partitions
from nodeprop.sources.workspace import checkpoint


def _bucket_offset(total_col: str, groups: Sequence[str]) -> Column:
    """Sum `total_col` over the group's preceding buckets. Expects one row per bucket."""
    window = Window.partitionBy(*groups).orderBy("_bucket")
    preceding_sum = F.sum(total_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(preceding_sum, lit(0))


def with_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add the running total of each amount within its group, ordered by `bucket`, then `order`."""
    keys = [*groups, "_bucket"]
    bucketed_df = df.withColumn("_bucket", bucket)
    sum_cols = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    offset_cols = [
        _bucket_offset(name, groups).alias(f"_before_{name}") for name in amounts
    ]
    offsets_df = bucketed_df.groupBy(*keys).agg(*sum_cols).select(*keys, *offset_cols)
    bucket_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: col(f"_before_{name}") + F.sum(amount).over(bucket_window)
        for name, amount in amounts.items()
    }
    # The window needs this shuffle anyway, so broadcasting either side would gain nothing.
    totals_df = bucketed_df.join(offsets_df.hint("shuffle_hash"), keys).withColumns(
        totals
    )
    return totals_df.drop("_bucket", *(f"_before_{name}" for name in amounts))


def with_sorted_position(
    df: DataFrame, order: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based `position` within each group, sorted by `order` ascending.

    `order` must be unique within a group, and the number of groups must be small.
    """
    sorted_df = df.repartitionByRange(*groups, *order).sortWithinPartitions(
        *groups, *order
    )
    # Range bounds are sampled, so checkpoint to keep the buckets stable across both reads.
    id_cols = {"_bucket": spark_partition_id(), "_row": monotonically_increasing_id()}
    indexed_df = checkpoint(sorted_df.withColumns(id_cols))
    keys = [*groups, "_bucket"]
    counts_df = indexed_df.groupBy(*keys).agg(
        count("*").alias("n"), F.min("_row").alias("first_row")
    )
    # Safe to collect: at most one row per partition plus one per group.
    counts = counts_df.toArrow().sort_by("first_row")
    counts_pdf = counts.to_pandas()
    cumulative_counts = (counts_pdf.groupby(list(groups)) if groups else counts_pdf)[
        "n"
    ].cumsum()
    offsets = pa.array(
        cumulative_counts - counts_pdf["n"] - counts_pdf["first_row"], pa.int64()
    )
    offsets_df = df.sparkSession.createDataFrame(
        counts.select(keys).append_column("_offset", offsets)
    )
    joined_df = indexed_df.join(broadcast(offsets_df), keys)
    return joined_df.select(
        *df.columns, (col("_row") + col("_offset")).alias("position")
    )


def with_shuffled_running_totals(
    df: DataFrame,
    random_key: Column,
    tiebreakers: Sequence[str],
    groups: Sequence[str] = (),
    **amounts: Column,
) -> DataFrame:
    """Add running totals ordered by `random_key` (from `random_bits`), then by `tiebreakers`."""
    bucket_bits = (4 * get_shuffle_partitions(df.sparkSession)).bit_length()
    bucket = shiftright(random_key, RANDOM_BITS - bucket_bits)
    return with_running_totals(
        df, groups, bucket, [random_key, *tiebreakers], **amounts
    )


def with_shuffled_position(
    df: DataFrame, random_key: Column, groups: Sequence[str]
) -> DataFrame:
    """Add a zero-based `position` within each group, ordered by `random_key` (from `random_bits`)."""
    numbered_df = with_shuffled_running_totals(
        df, random_key, df.columns, groups, position=lit(1)
    )
    return numbered_df.withColumn("position", col("position") - 1)


def with_position_per_key(
    df: DataFrame, keys: list[str], size_bound: float = math.inf
) -> DataFrame:
    """Add a zero-based `position` and the row count `n_rows` per key, for high-cardinality keys.

    Rows are ordered by a hash of their content, and hot keys are salted by ranges of that hash, so
    positions depend only on the data. `size_bound` is an upper bound on the number of rows per key.
    """
    row_hash = random_bits("numbering", 0, *df.columns)
    order = [row_hash, *(column for column in df.columns if column not in keys)]
    hot_keys = size_bound > get_hot_key_rows(df.sparkSession) and HotKeys(df, keys)
    if not hot_keys:
        key_window = Window.partitionBy(*keys)
        position = row_number().over(key_window.orderBy(*order)).cast("long") - 1
        return df.withColumns(
            {"position": position, "n_rows": count("*").over(key_window)}
        )

    salted_keys = [*keys, "_bucket"]
    salted_df = hot_keys.cut_in_order(df, row_hash).withColumnRenamed(
        "_salt", "_bucket"
    )
    n_rows = F.sum("count").over(Window.partitionBy(*keys)).alias("n_rows")
    counts_df = salted_df.groupBy(*salted_keys).count()
    offsets_df = counts_df.select(
        *salted_keys, _bucket_offset("count", keys).alias("_offset"), n_rows
    )
    position_in_bucket = (
        row_number().over(Window.partitionBy(*salted_keys).orderBy(*order)) - 1
    )
    position = (col("_offset") + position_in_bucket).alias("position")
    return salted_df.join(offsets_df.hint("merge"), salted_keys).select(
        *df.columns, position, "n_rows"
    )
