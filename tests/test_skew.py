"""Tests that skewed keys produce correct results and are distributed across tasks."""

import numpy as np
import pytest
from pyspark.sql.functions import array, col, spark_partition_id, when

from nodeprop.functions.matrices import pack_matrix, pack_vector_column, unpack_matrix
from nodeprop.operators.folding import FAN_IN, add_up, tree_aggregate
from nodeprop.operators.graph import Graph
from nodeprop.operators.messages import TiledGraph
from nodeprop.operators.numbering import with_sorted_position, with_position_per_key
from nodeprop.operators.pooling import EdgeSum
from nodeprop.operators.skew import skew_join, repeat_rows
from nodeprop.session import settings
from tests.helpers import collect_sorted_rows

N_ROWS = 9000


@pytest.fixture(autouse=True)
def separate_tasks(spark, as_if_large):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.fixture
def facts(spark):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(N_ROWS).withColumn("key", key)


def largest_partition_fraction(df) -> float:
    partition_sizes = (
        df.select(spark_partition_id().alias("task"), "*")
        .toPandas()["task"]
        .value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, facts, how):
    dim_df = spark.range(600).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    salted_df = skew_join(facts, dim_df, ["key"], how)
    expected_df = facts.join(dim_df, "key", how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(expected_df)
    assert largest_partition_fraction(salted_df) < 0.25


def test_position_per_key_splits_hot_key_across_partitions(facts):
    numbered_df = with_position_per_key(facts, ["key"])
    for _, group in numbered_df.toPandas().groupby("key"):
        assert sorted(group["position"]) == list(range(len(group)))
        assert (group["n_rows"] == len(group)).all()
    assert largest_partition_fraction(numbered_df) < 0.25
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        with_position_per_key(facts, ["key"], size_bound=0)
    )


def test_sorted_position_is_consecutive_across_partitions(facts):
    numbered_df = with_sorted_position(
        facts.withColumn("group", col("key") == 0), ["id"], ["group"]
    )
    assert all(row.position == row.id // 2 for row in numbered_df.collect())
    assert largest_partition_fraction(numbered_df) < 0.25


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeated_df = repeat_rows(
        spark.createDataFrame([(1, N_ROWS), (2, 60), (3, 1)], ["id", "n"]), "n"
    )
    expected = [
        (key, copy_idx)
        for key, n in ((1, N_ROWS), (2, 60), (3, 1))
        for copy_idx in range(n)
    ]
    assert sorted(repeated_df.collect()) == expected
    assert largest_partition_fraction(repeated_df) < 0.25


def test_hub_edges_are_split_across_tiles(spark):
    class EdgeSumWithMaxPartial(EdgeSum):
        def finish(self, nodes, partials):
            max_partial = np.zeros(len(nodes.sizes))
            np.maximum.at(max_partial, nodes.owner, partials[:, -1])
            return np.column_stack([super().finish(nodes, partials), max_partial])

    nodes_df = spark.range(40_000).toDF("node_idx")
    star_graph = Graph.store(
        nodes_df.selectExpr("node_idx AS src", "0L AS dst"), nodes_df
    )
    messages_df = nodes_df.withColumn(
        "message", pack_vector_column(array(col("node_idx")))
    )
    pooled_df = TiledGraph(star_graph, 8, targets=col("node_idx") == 0).exchange(
        messages_df,
        EdgeSumWithMaxPartial(1),
        lambda node_batch, pools: {"h": pack_matrix(pools[0])},
        "h binary",
        True,
    )
    ((total, max_partial),) = unpack_matrix(pooled_df.toArrow()["h"])
    assert total == sum(range(40_000)) and max_partial < 0.3 * 40_000


def test_tree_aggregate_merges_more_partitions_than_fan_in(spark):
    df = spark.range(0, 1000, numPartitions=FAN_IN + 5)
    totals = tree_aggregate(
        df, lambda batch: {"sum": batch[0].sum().as_py()}, add_up, FAN_IN + 5
    )
    assert totals == {"sum": sum(range(1000))}
