"""Update node degrees and the training graph from a citation stream. The papers table is static."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from nodeprop.operators.graph import (
    add_reverse_edges,
    counted_citations,
    degrees,
    self_loops,
    to_undirected,
)
from nodeprop.sources.change_logs import ChangeLog
from nodeprop.sources.stores import PartitionedTable
from nodeprop.sources.tables import Tables
from nodeprop.sources.workspace import checkpoint, resolve_output_dir
from nodeprop.streaming.runner import CATCH_UP, StreamOptions, follow

# A table's initial rows are treated as a micro-batch that precedes batch 0.
_INITIAL_BATCH_ID = -1


def stream_node_degrees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Incrementally update the degrees of citing and cited papers as citations arrive.

    Each micro-batch writes only per-paper increments, so it does not need to read the table.
    """
    tables = Tables(spark, data_dir)
    path = f"{resolve_output_dir(spark, out_dir)}/live_degrees"
    schema = "node_idx bigint, out_deg bigint, in_deg bigint"
    table = ChangeLog(
        spark, path, schema, _sum_degree_increments, options.compact_after
    )
    zero = lit(0).cast("long")
    initial_df = tables.papers.select("node_idx").withColumns(
        {"out_deg": zero, "in_deg": zero}
    )
    table.upsert(initial_df, _INITIAL_BATCH_ID)

    def upsert_degrees(citations: DataFrame, batch_id: int) -> None:
        table.upsert(degrees(counted_citations(citations, tables.papers)), batch_id)

    follow(
        tables.stream("citations", options.files_per_batch),
        path,
        upsert_degrees,
        options,
    )
    return table.read()


def _sum_degree_increments(gains: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("out_deg", "in_deg"))
    return gains.groupBy("node_idx").agg(*totals)


def stream_training_graph(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Append edges from incoming citations to the stored bidirectional graph.

    Stateful deduplication emits each node pair once, so existing edges are never read or
    rewritten. Each micro-batch writes its own partition, which is overwritten on replay.
    """
    tables = Tables(spark, data_dir)
    path = f"{resolve_output_dir(spark, out_dir)}/live_training_graph.parquet"
    schema = "src bigint, dst bigint, added_loop boolean"
    table = PartitionedTable(spark, path, schema, "batch", col("batch"))
    self_loop_cols = {"added_loop": lit(True), "batch": lit(_INITIAL_BATCH_ID)}
    table.initialize(self_loops(tables.papers).withColumns(self_loop_cols))

    def write_edges(pairs: DataFrame, batch_id: int) -> None:
        edges = add_reverse_edges(
            counted_citations(checkpoint(pairs), tables.papers).drop("copies")
        )
        table.replace_partitions(
            edges.withColumns({"added_loop": lit(False), "batch": lit(batch_id)})
        )

    new_pairs = to_undirected(
        tables.stream("citations", options.files_per_batch)
    ).dropDuplicates()
    follow(new_pairs, path, write_edges, options)
    return table.read()
