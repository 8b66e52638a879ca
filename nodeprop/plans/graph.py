"""Jobs that build and profile the citation graph."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count_if,
    inline,
    lit,
    percentile_approx,
    stack,
)

from nodeprop.functions.labels import is_labelled_in_split
from nodeprop.operators import graph
from nodeprop.operators.locality import MAX_CLUSTER_SIZE, find_clusters
from nodeprop.sources.stores import write_table
from nodeprop.sources.tables import Tables
from nodeprop.sources.workspace import resolve_output_dir

QUANTILES_PER_MILLE = (500, 900, 990, 999)

# The rank error of an approximate quantile is at most the number of papers divided by this.
QUANTILE_ACCURACY = 10_000


def load_graph(tables: Tables, relations: tuple[str, ...] = ()) -> graph.Graph:
    """Load a model's input graph: the typed graph for `relations`, or else the training graph."""
    if relations:
        edges = graph.typed_edges(tables.citations, tables.papers, relations)
    else:
        edges = graph.training_edges(tables.citations, tables.papers)
    materialized = graph.Graph.store(edges, tables.papers, relations)
    loop_relation = "self_loop" if "self_loop" in relations else None
    return replace(
        materialized, clusters=tables.node_clusters, loop_relation=loop_relation
    )


def training_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the training graph: citation edges in both directions, plus a self-loop per paper."""
    tables = Tables(spark, data_dir)
    edges = graph.training_edges(tables.citations, tables.papers)
    return write_table(
        edges, f"{resolve_output_dir(spark, out_dir)}/training_graph.parquet"
    )


def walk_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random walk graph: every citation row, plus self-loops to avoid dead ends."""
    tables = Tables(spark, data_dir)
    citation_counts = graph.counted_citations(tables.citations, tables.papers)
    return graph.walk_edges(citation_counts, tables.papers).select("src", "dst")


def typed_relations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the typed graph used by relation-aware models, partitioned by relation."""
    tables = Tables(spark, data_dir)
    edges = graph.typed_edges(tables.citations, tables.papers)
    return write_table(
        edges, f"{resolve_output_dir(spark, out_dir)}/typed_graph.parquet", ["rel"]
    )


def partition_graph(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    most: int = MAX_CLUSTER_SIZE,
) -> DataFrame:
    """Write each paper's `cluster` of at most `most` linked papers, used to partition work."""
    clusters = find_clusters(load_graph(Tables(spark, data_dir)), most)
    return write_table(
        clusters, f"{resolve_output_dir(spark, out_dir)}/node_clusters.parquet"
    )


def citation_degrees(tables: Tables) -> DataFrame:
    """Return (node_idx, out_deg, in_deg) for every paper, counting duplicate citations."""
    return graph.degrees(
        graph.counted_citations(tables.citations, tables.papers), tables.papers
    )


def node_degrees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the degree features: each paper's citation out-degree and in-degree."""
    degrees = citation_degrees(Tables(spark, data_dir))
    return write_table(
        degrees, f"{resolve_output_dir(spark, out_dir)}/node_degrees.parquet"
    )


def degree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edge counts and degree statistics for the input, walk and training graphs."""
    tables = Tables(spark, data_dir)
    in_deg = col("in_deg")
    out_deg = col("out_deg")
    training_deg = col("training_deg")
    degrees_by_graph = stack(
        lit(3),
        *(lit("given"), in_deg, out_deg),
        *(lit("walk"), in_deg + 1, out_deg + 1),
        *(lit("training"), training_deg, training_deg),
    )
    return (
        graph.compute_degrees(tables.citations, tables.papers)
        .select(degrees_by_graph.alias("graph", "in_deg", "out_deg"))
        .groupBy("graph")
        .agg(
            F.sum(in_deg).alias("n_edges"),
            avg(in_deg).alias("mean_in"),
            avg(out_deg).alias("mean_out"),
            F.max(in_deg).alias("max_in"),
            F.max(out_deg).alias("max_out"),
            count_if(in_deg == 0).alias("n_no_in"),
            count_if(out_deg == 0).alias("n_no_out"),
        )
    )


def degree_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the out-, in- and training degrees, for tuning fan-outs."""
    tables = Tables(spark, data_dir)
    probabilities = [per_mille / 1000 for per_mille in QUANTILES_PER_MILLE]
    kinds = ("out", "in", "training")
    quantiles = graph.compute_degrees(tables.citations, tables.papers).agg(
        *(
            percentile_approx(f"{kind}_deg", probabilities, QUANTILE_ACCURACY).alias(
                kind
            )
            for kind in kinds
        )
    )
    unpivoted = quantiles.unpivot([], list(kinds), "kind", "degree")
    with_per_mille = unpivoted.withColumn("per_mille", lit(list(QUANTILES_PER_MILLE)))
    return with_per_mille.select("kind", inline(arrays_zip("per_mille", "degree")))


def receptive_field_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each paper's one- and two-hop receptive field size without neighbor sampling."""
    tables = Tables(spark, data_dir)
    return graph.estimate_two_hop_reach(tables.citations, tables.papers)


def neighbor_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the train labels among each paper's citing and cited neighbors, per relation."""
    tables = Tables(spark, data_dir)
    relations = ("cite", "cite_by")
    non_self_citations = tables.citations.filter(col("src") != col("dst"))
    edges = graph.typed_edges(non_self_citations, tables.papers, relations)
    train_papers = tables.papers.filter(is_labelled_in_split("train"))
    return graph.incoming_class_counts(edges, tables.papers, train_papers, relations)
