"""Jobs that sample fanout-limited neighbourhoods from the training graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, size, sort_array

from nodeprop.domain import FEATURE_WIDTH
from nodeprop.functions.labels import in_split, is_labelled_in_split
from nodeprop.operators.graph import Graph
from nodeprop.operators.propagation import average_sources
from nodeprop.operators.sampling import (
    TRAINING_FANOUTS,
    NeighborSampler,
    explode_sampled_edges,
    get_scoring_config,
)
from nodeprop.operators.splits import assign_ordered_batches, assign_shuffled_batches
from nodeprop.plans.batches import TRAIN_BATCH
from nodeprop.plans.graph import load_graph
from nodeprop.sources.tables import Tables

FANOUT = TRAINING_FANOUTS[0]


def _build_sampler(tables: Tables, seed: int) -> NeighborSampler:
    return NeighborSampler(load_graph(tables), seed)


def _sample_block_edges(
    tables: Tables, batches: DataFrame, fanouts: Sequence[int], seed: int
) -> DataFrame:
    seed_nodes = batches.select("batch_id", "node_idx")
    edges = explode_sampled_edges(
        _build_sampler(tables, seed).blocks(seed_nodes, fanouts)
    )
    return edges.select("batch_id", "layer", "dst", "slot", "src")


def _sample_all_nodes(tables: Tables, fanout: int, seed: int) -> DataFrame:
    all_nodes = tables.papers.select(col("node_idx").alias("dst"))
    return explode_sampled_edges(_build_sampler(tables, seed).draw(all_nodes, fanout))


def sample_neighbors(
    spark: SparkSession, data_dir: str, fanout: int = FANOUT, seed: int = 0
) -> DataFrame:
    """Sample up to `fanout` incoming edges per paper, uniformly without replacement."""
    return _sample_all_nodes(Tables(spark, data_dir), fanout, seed)


def sampled_neighbor_mean(
    spark: SparkSession, data_dir: str, fanout: int = FANOUT, seed: int = 0
) -> DataFrame:
    """Return each paper's sampled neighbours and the mean of their text features."""
    tables = Tables(spark, data_dir)
    graph = Graph.store(
        _sample_all_nodes(tables, fanout, seed).select("src", "dst"), tables.papers
    )
    sources = sort_array(collect_list("src")).alias("sources")
    sampled = graph.edges.groupBy(col("dst").alias("node_idx")).agg(sources)
    means = average_sources(graph, sampled, FEATURE_WIDTH, tables.features)
    return means.select(
        "node_idx",
        size("sources").alias("n_sampled"),
        "sources",
        col("x").alias("mean"),
    )


def sample_train_blocks(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = TRAIN_BATCH,
    fanouts: Sequence[int] = TRAINING_FANOUTS,
    seed: int = 0,
) -> DataFrame:
    """Sample per-layer edges for one epoch of shuffled training batches."""
    tables = Tables(spark, data_dir)
    train_papers = tables.papers.filter(is_labelled_in_split("train")).select(
        "node_idx"
    )
    return _sample_block_edges(
        tables,
        assign_shuffled_batches(train_papers, batch_size, range(1), seed),
        fanouts,
        seed,
    )


def inference_blocks(
    spark: SparkSession, data_dir: str, n_layers: int, seed: int = 0
) -> DataFrame:
    """Sample per-layer edges for scoring the test papers with a network of depth `n_layers`."""
    tables = Tables(spark, data_dir)
    fanouts, batch_size = get_scoring_config(n_layers)
    test_papers = tables.papers.filter(in_split("test")).select("node_idx")
    return _sample_block_edges(
        tables, assign_ordered_batches(test_papers, batch_size), fanouts, seed
    )


def inference_blocks_two_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two-layer blocks for the test papers (fanout 50 per layer, batch size 600)."""
    return inference_blocks(spark, data_dir, n_layers=2)


def inference_blocks_three_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three-layer blocks for the test papers (fanouts 40, 40 and 10, batch size 200)."""
    return inference_blocks(spark, data_dir, n_layers=3)
