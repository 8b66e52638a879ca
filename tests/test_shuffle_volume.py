"""Test shuffle volume and shuffle file cleanup when processing large graphs."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import array, col, explode, lit, sin

from nodeprop.functions.matrices import pack_matrix, pack_vector_column, unpack_matrix
from nodeprop.operators.features import with_features
from nodeprop.operators.graph import Graph
from nodeprop.operators.messages import TiledGraph
from nodeprop.operators.pooling import EdgeSum
from nodeprop.session import TASK_BYTES_CONF, settings
from nodeprop.sources.workspace import checkpoint, temporary_table
from tests.helpers import assert_close

N_NODES, DEGREE, WIDTH = 8000, 24, 64


@contextmanager
def shuffled_bytes(spark) -> Iterator[list[int]]:
    """Yield a list and, on exit, append the shuffle bytes written by jobs run in the block."""
    sc = spark.sparkContext._jsc.sc()
    bytes_written = []

    def get_total_shuffle_write() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_write()
    yield bytes_written
    bytes_written.append(get_total_shuffle_write() - bytes_before)


def list_shuffle_files(spark) -> set[Path]:
    manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = (Path(local_dir) for local_dir in manager.localDirsString())
    return {
        path for local_dir in local_dirs for path in local_dir.glob("*/shuffle_*.data")
    }


@pytest.fixture(scope="module")
def scattered(spark) -> Graph:
    """Build a random graph with no community structure and up to DEGREE in-neighbors per node."""
    nodes_df = spark.range(N_NODES).toDF("node_idx")
    edges_df = nodes_df.withColumn("k", explode(lit(list(range(DEGREE))))).selectExpr(
        f"pmod(xxhash64(node_idx, k), {N_NODES}) AS src", "node_idx AS dst"
    )
    return Graph.store(edges_df.distinct(), nodes_df)


def test_vectors_are_not_shuffled_per_edge(spark, scattered):
    vector = array(*(sin(col("node_idx") + i / WIDTH) for i in range(WIDTH)))
    messages_df = scattered.nodes.withColumn("message", pack_vector_column(vector))
    with settings(spark, {TASK_BYTES_CONF: str(2**20)}):
        tiled_graph = TiledGraph(scattered, 8 * WIDTH)
        with shuffled_bytes(spark) as bytes_written:
            aggregated_df = tiled_graph.exchange(
                messages_df,
                EdgeSum(WIDTH),
                lambda nodes, pooled: {"h": pack_matrix(pooled[0])},
                "h binary",
            )
            actual = aggregated_df.toArrow().sort_by("node_idx")

    edges = scattered.edges.toPandas()
    expected = np.zeros((N_NODES, WIDTH))
    np.add.at(
        expected,
        edges["dst"],
        np.sin(edges[["src"]].to_numpy() + np.arange(WIDTH) / WIDTH),
    )
    assert_close(unpack_matrix(actual["h"]), expected)
    assert bytes_written[0] < scattered.n_edges * 8 * WIDTH / 3


def test_missing_node_row_raises_error(scattered):
    messages_df = scattered.nodes.where("node_idx > 0").withColumn(
        "message", lit(bytes(8))
    )
    with pytest.raises(Exception, match="exactly one row"):
        TiledGraph(scattered, 8).exchange(
            messages_df,
            EdgeSum(1),
            lambda nodes, pooled: {"h": pack_matrix(pooled[0])},
            "h binary",
        ).collect()


@pytest.mark.parametrize("store", [checkpoint, temporary_table])
def test_materialization_cleans_up_shuffle_files(spark, store):
    files_before = list_shuffle_files(spark)
    conf_before = spark.conf.getAll
    df = spark.range(1000).repartition(4, "id")
    stored_df = store(df)
    assert (
        list_shuffle_files(spark) <= files_before and spark.conf.getAll == conf_before
    )
    assert sorted(stored_df.collect()) == sorted(df.collect())
