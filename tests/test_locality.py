"""Test that clustering co-locates linked papers, respects size limits, and preserves results."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from nodeprop.operators.graph import Graph, training_edges
from nodeprop.operators.locality import Cells, find_clusters
from nodeprop.plans import graph as graph_jobs
from nodeprop.plans import scoring
from nodeprop.session import settings
from tests.brute_force import DenseNetwork, dense
from tests.helpers import assert_close, collect_columns_by_id, collect_sorted_rows

N_NODES, N_COMMUNITIES, MOST = 4000, 40, 150


@pytest.fixture(scope="module")
def planted(spark) -> Graph:
    """Build a clustered graph with planted communities of non-contiguous node IDs.

    Each node cites five nodes in its community, one random node, and a shared hub.
    """
    nodes_df = spark.range(N_NODES).toDF("node_idx")
    random_node_expr = f"pmod(xxhash64(node_idx, k), {N_NODES})"
    community_node_expr = f"{random_node_expr} div {N_COMMUNITIES} * {N_COMMUNITIES} + node_idx % {N_COMMUNITIES}"
    citations_df = nodes_df.withColumn("k", explode(lit(list(range(7))))).selectExpr(
        "node_idx AS src",
        f"CASE k WHEN 0 THEN 0L WHEN 1 THEN {random_node_expr} ELSE {community_node_expr} END AS dst",
    )
    graph = Graph.store(training_edges(citations_df, nodes_df), nodes_df)
    return replace(graph, clusters=find_clusters(graph, MOST))


def test_clusters_recover_communities_within_size_limit(planted):
    actual = collect_columns_by_id(planted.clusters, np.arange(N_NODES))
    assert np.unique(actual["cluster"], return_counts=True)[1].max() <= MOST
    assert (
        actual["cluster"] % N_COMMUNITIES == actual["node_idx"] % N_COMMUNITIES
    ).mean() > 0.6


def test_cluster_size_limit_is_enforced_regardless_of_query_plan(
    spark, planted, request
):
    expected = collect_sorted_rows(find_clusters(planted, most=30, n_rounds=3))
    assert (
        20
        < np.unique([cluster for _, cluster in expected], return_counts=True)[1].max()
        <= 30
    )
    request.getfixturevalue("as_if_large")
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_rows(find_clusters(planted, most=30, n_rounds=3)) == expected
        )


def test_clustered_cells_are_balanced_and_reduce_shuffled_vectors(planted):
    edges = planted.edges.where("dst <> 0").toPandas()

    def count_shuffled_vectors(graph: Graph) -> int:
        dst_cells = collect_columns_by_id(
            Cells.cut(graph, 40).nodes, np.arange(N_NODES)
        )["cell"][edges["dst"]]
        assert np.bincount(dst_cells).max() < 1.1 * (graph.n_edges + graph.n_nodes) / 40
        return len(set(zip(dst_cells, edges["src"])))

    assert count_shuffled_vectors(planted) < 0.65 * count_shuffled_vectors(
        replace(planted, clusters=None)
    )


def test_stored_clusters_do_not_change_scores(spark, odd_dir, as_if_large, tmp_path):
    data = dense(odd_dir)
    collect_columns_by_id(
        graph_jobs.partition_graph(spark, odd_dir, tmp_path, most=50), data.ids
    )
    result_df = scoring.score(
        spark, odd_dir, None, "relation_attn", clusters_dir=tmp_path
    )
    test_mask = data.split == "test"
    expected = DenseNetwork(data, "relation_attn").logits(data.codes("train", "val"))[
        test_mask
    ]
    assert_close(
        collect_columns_by_id(result_df, data.ids[test_mask])["logits"], expected
    )
