import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from nodeprop.operators.graph import Graph
from nodeprop.operators.sampling import NeighborSampler, explode_sampled_edges
from nodeprop.plans import sampling
from nodeprop.session import HOT_KEY_ROWS_CONF, settings
from tests.brute_force import dense
from tests.helpers import assert_close, assert_counts_near_expected, collect_sorted_rows


def validate_sampled_edges(data, edges, dst_mask, fanout):
    """Validate the sampled edges and return them as an adjacency matrix."""
    sampled_adj = np.zeros_like(data.training)
    np.add.at(
        sampled_adj, (data.positions(edges["dst"]), data.positions(edges["src"])), 1
    )
    assert (sampled_adj <= data.training).all()
    assert (
        sampled_adj.sum(axis=1)
        == np.minimum(data.training.sum(axis=1), fanout) * dst_mask
    ).all()
    sorted_edges = edges.sort_values(["dst", "slot"])
    assert (sorted_edges["slot"] == sorted_edges.groupby("dst").cumcount()).all()
    return sampled_adj


def validate_batches(data, edges_df, fanouts):
    """Check that each layer covers the next layer's nodes and return the seed nodes per batch."""
    batches = []
    for batch_id, rows in edges_df.toPandas().groupby("batch_id"):
        assert batch_id == len(batches) and set(rows["layer"]) == set(
            range(len(fanouts))
        )
        batches.append(sorted(set(rows["dst"][rows["layer"] == len(fanouts) - 1])))
        dst_mask = np.isin(data.ids, batches[-1])
        for layer in reversed(range(len(fanouts))):
            sampled_adj = validate_sampled_edges(
                data, rows[rows["layer"] == layer], dst_mask, fanouts[layer]
            )
            dst_mask |= sampled_adj.any(axis=0)
    return batches


def test_neighbors_are_sampled_uniformly_for_every_paper(spark, data_dir):
    data = dense(data_dir)
    sampled_adj = validate_sampled_edges(
        data, sampling.sample_neighbors(spark, data_dir).toPandas(), True, 20
    )
    prob = np.minimum(20 / data.training.sum(axis=1, keepdims=True), 1)
    expected = data.training * prob
    assert_counts_near_expected(
        sampled_adj.sum(axis=0),
        expected.sum(axis=0),
        (expected * (1 - prob)).sum(axis=0),
    )


def test_sampling_is_independent_of_partitioning_and_hot_key_splitting(
    spark, odd_dir, as_if_large
):
    expected = collect_sorted_rows(sampling.sample_neighbors(spark, odd_dir))
    for hot_key_rows in ("20", "25000"):
        with settings(
            spark,
            {"spark.sql.shuffle.partitions": "3", HOT_KEY_ROWS_CONF: hot_key_rows},
        ):
            assert (
                collect_sorted_rows(sampling.sample_neighbors(spark, odd_dir))
                == expected
            )


@pytest.mark.parametrize("degree", [21, 256, 700])
def test_hub_edges_are_sampled_uniformly(spark, as_if_large, degree):
    hub = lit(-1).cast("long").alias("dst")
    n_samples = 4000
    edges_df = spark.range(degree).select(col("id").alias("src"), hub)
    sampler = NeighborSampler(
        Graph.store(edges_df, spark.range(-1, degree).toDF("node_idx"))
    )
    rows = explode_sampled_edges(
        sampler.draw(spark.range(n_samples).select("id", hub), 20, ["id"])
    ).toPandas()
    assert (rows.groupby("id")[["src", "slot"]].nunique() == 20).all(axis=None)
    assert len(rows) == 20 * n_samples and rows["slot"].max() == 19
    prob = 20 / degree
    counts = np.bincount(rows["src"], minlength=degree)
    assert_counts_near_expected(counts, n_samples * prob, n_samples * prob * (1 - prob))


def test_train_blocks(spark, data_dir):
    data = dense(data_dir)
    result_df = sampling.sample_train_blocks(spark, data_dir, batch_size=64)
    batches = validate_batches(data, result_df, (20, 20))
    seeds = sum(batches, [])
    assert sorted(seeds) == data.ids[data.labelled("train")].tolist() != seeds
    assert all(len(batch) == 64 for batch in batches[:-1])


def test_inference_blocks_for_two_layers(spark, data_dir):
    data = dense(data_dir)
    batches = validate_batches(
        data, sampling.inference_blocks_two_layers(spark, data_dir), (50, 50)
    )
    assert batches == [data.ids[data.split == "test"].tolist()]


def test_inference_blocks_for_three_layers(spark, medium_dir):
    data = dense(medium_dir)
    test_ids = data.ids[data.split == "test"].tolist()
    result_df = sampling.inference_blocks_three_layers(spark, medium_dir)
    assert validate_batches(data, result_df, (40, 40, 10)) == [
        test_ids[:200],
        test_ids[200:],
    ]


def test_sampled_mean_averages_source_features(spark, data_dir):
    data = dense(data_dir)
    rows = sorted(sampling.sampled_neighbor_mean(spark, data_dir).collect())
    assert [row.node_idx for row in rows] == data.ids.tolist()
    for row, edge_counts in zip(rows, data.training):
        sources = data.positions(row.sources)
        assert row.sources == sorted(row.sources)
        assert row.n_sampled == len(sources) == min(edge_counts.sum(), 20)
        assert (np.bincount(sources, minlength=len(edge_counts)) <= edge_counts).all()
        assert_close(row.mean, data.x[sources].mean(axis=0))
