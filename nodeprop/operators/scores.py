"""Upsert class scores and derive predictions and submission rows from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by

from nodeprop.domain import N_CLASSES
from nodeprop.functions.vectors import argmax, is_valid_vector
from nodeprop.operators.skew import skew_join
from nodeprop.sources.stores import PartitionedTable
from nodeprop.sources.workspace import checkpoint

SCORE_KEY = ["run_name", "node_idx"]


def get_latest_scores(run_logits: DataFrame, **columns: Column) -> DataFrame:
    """Evaluate `columns` on the latest row with valid logits for each run and node.

    The columns are computed before the shuffle, so the logits are shuffled only if requested.
    """
    valid_df = run_logits.filter(is_valid_vector(col("logits"), N_CLASSES))
    latest_cols = (
        max_by(column, "written_at").alias(name) for name, column in columns.items()
    )
    return valid_df.groupBy(*SCORE_KEY).agg(*latest_cols)


def get_latest_predictions(run_logits: DataFrame) -> DataFrame:
    """Return (run_name, node_idx, predicted) from the latest valid scores."""
    return get_latest_scores(run_logits, predicted=argmax(col("logits")))


def upsert_scores(table: PartitionedTable, updates_df: DataFrame) -> None:
    """Upsert the rows of `updates_df` (one per run and node) that are newer than the stored rows.

    The upsert is idempotent and batches may arrive out of order. A batch with no newer rows writes
    nothing. Only the partitions that the batch touches are read.
    """
    table.recover()
    updates_df = checkpoint(updates_df)
    stored_df = table.read_around(updates_df).select(
        *SCORE_KEY, col("written_at").alias("stored_at")
    )
    is_newer = col("stored_at").isNull() | (col("written_at") > col("stored_at"))
    newer_df = (
        updates_df.join(stored_df, SCORE_KEY, "left").filter(is_newer).drop("stored_at")
    )
    table.upsert(checkpoint(newer_df), SCORE_KEY)


def is_complete_id() -> Column:
    """Check that an id mapping has both a node and a non-empty external id. Never returns null."""
    external_id = col("paper_id")
    return col("node_idx").isNotNull() & external_id.isNotNull() & (external_id != "")


def distinct_external_ids(paper_ids: DataFrame) -> DataFrame:
    """Return the complete id mappings, deduplicated, as (node_idx, id)."""
    complete_df = paper_ids.filter(is_complete_id())
    return complete_df.select("node_idx", col("paper_id").alias("id")).distinct()


def with_external_ids(papers: DataFrame, paper_ids: DataFrame) -> DataFrame:
    """Return one row per paper and external `id`, or one row with a null `id` if it has none."""
    external_ids = distinct_external_ids(paper_ids)
    # A left join cannot be split on a node with very many ids, so use an inner and an anti join.
    matched_df = skew_join(external_ids, papers, ["node_idx"])
    unmatched_df = papers.join(
        external_ids.select("node_idx").distinct(), "node_idx", "left_anti"
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def filter_to_template(df: DataFrame, template: DataFrame) -> DataFrame:
    """Keep the rows whose `id` appears in the template."""
    return skew_join(df, template.select("id").distinct(), ["id"], "left_semi")
