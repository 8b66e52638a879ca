import numpy as np
import pytest
from pyspark.sql.functions import col, posexplode, reverse, when
from nodeprop.models.architectures import NETWORKS
from nodeprop.operators.features import with_features
from nodeprop.plans import scoring
from nodeprop.session import TASK_BYTES_CONF, settings
from nodeprop.sources.stores import logits_store
from nodeprop.sources.tables import Tables
from tests.brute_force import DenseNetwork, cross_entropy, dense, relu
from tests.helpers import assert_close, collect_columns_by_id
from tests.test_sampling import validate_batches


@pytest.mark.parametrize("model", NETWORKS)
def test_scores_match_dense_reference_and_are_stored(spark, data_dir, tmp_path, model):
    data = dense(data_dir)
    test_mask = data.split == "test"
    expected = DenseNetwork(data, model).logits(data.codes("train", "val"))[test_mask]
    result_df = getattr(scoring, f"score_{model}")(spark, data_dir, tmp_path)
    assert_close(
        collect_columns_by_id(result_df, data.ids[test_mask])["logits"], expected
    )
    stored_df = logits_store(spark, tmp_path).select(model)
    assert_close(
        collect_columns_by_id(stored_df, data.ids[test_mask])["logits"], expected, 1e-6
    )


def test_validation_masks_val_labels(spark, data_dir):
    data = dense(data_dir)
    val_mask = data.labelled("val")
    logits = DenseNetwork(data, "label_sage").logits(data.codes("train"))[val_mask]
    labels = data.label[val_mask]
    accuracy = (logits.argmax(axis=1) == labels).mean()
    expected = len(labels), cross_entropy(logits, labels).mean(), accuracy
    assert_close(scoring.validate_checkpoint(spark, data_dir).first(), expected)


def test_sampled_scores_are_exact_when_no_edges_are_dropped(spark, data_dir):
    data = dense(data_dir)
    test_mask = data.split == "test"
    exceeds_fanout = data.training.sum(axis=1) > 50
    is_exact = (data.training @ exceeds_fanout == 0)[test_mask]
    expected = DenseNetwork(data, "label_sage").logits(data.codes("train", "val"))[
        test_mask
    ]
    actual = collect_columns_by_id(
        scoring.score_label_sage_sampled(spark, data_dir), data.ids[test_mask]
    )
    assert (actual["is_exact"] == is_exact).all() and 0 < is_exact.sum() < len(is_exact)
    assert_close(actual["logits"][is_exact], expected[is_exact])
    relative_error = np.linalg.norm(
        actual["logits"] - expected, axis=1
    ) / np.linalg.norm(expected, axis=1)
    assert (relative_error < 0.1).mean() >= 0.8


@pytest.mark.parametrize("task_bytes", [2**28, 2**19])
def test_block_degrees_match_dense_reference_regardless_of_batch_partitioning(
    spark, odd_dir, task_bytes
):
    data = dense(odd_dir)
    net = DenseNetwork(dense(odd_dir), "label_conv")
    with settings(spark, {TASK_BYTES_CONF: task_bytes}):
        actual = scoring.conv_on_train_blocks(spark, odd_dir, batch_size=128).toArrow()
    edge_cols = col("node_idx").alias("dst"), posexplode("sources").alias("slot", "src")
    edges_df = spark.createDataFrame(actual).select("batch_id", "layer", *edge_cols)
    batches = validate_batches(data, edges_df, (20, 20))
    rows = actual.to_pandas()
    assert sorted(sum(batches, [])) == data.ids[data.labelled("train")].tolist()

    for batch_id, seeds in enumerate(batches):
        h = net.inputs(np.where(np.isin(data.ids, seeds), 1, data.codes("train")))
        for layer, layer_rows in rows[rows["batch_id"] == batch_id].groupby("layer"):
            block = np.zeros_like(data.training)
            destinations = data.positions(layer_rows["node_idx"])
            for dst, sources in zip(destinations, layer_rows["sources"]):
                assert sources.tolist() == sorted(sources)
                np.add.at(block[dst], data.positions(sources), 1)
            g = net.mapped(layer, relu(net.conv(f"conv{layer}", block, h)), h)
            h = (
                net.decayed_head(net.norm("norm", net.gated(h, g)))
                if layer
                else relu(g)
            )
            assert_close(np.stack(layer_rows["h"]), h[destinations])


def test_rejects_incompatible_checkpoint(spark, small_dir, tmp_path):
    params_df = Tables(spark, small_dir).model_params
    is_projection = col("tensor") == "project.weight"
    transposed = when(is_projection, reverse("shape")).otherwise(col("shape"))
    invalid_df = params_df.where(col("tensor") != "gate.bias").withColumn(
        "shape", transposed
    )
    invalid_df.write.parquet(f"{tmp_path}/model_params.parquet")
    with pytest.raises(
        ValueError, match=r"gate.bias should be \(1,\) but is absent; project.weight"
    ):
        scoring.score_plain_sage(spark, tmp_path)
