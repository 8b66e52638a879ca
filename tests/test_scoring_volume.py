"""Test that full-graph scoring shuffles only a small number of vectors per paper."""

import numpy as np

from nodeprop.models.architectures import get_network
from nodeprop.operators.features import InputScaling
from nodeprop.operators.inference import GraphScorer
from nodeprop.plans import scoring
from nodeprop.plans.features import load_raw_inputs
from nodeprop.plans.graph import load_graph
from nodeprop.sources.tables import Tables
from tests.brute_force import DenseNetwork, dense
from tests.helpers import assert_close, collect_columns_by_id
from tests.test_shuffle_volume import shuffled_bytes

VECTOR_BYTES = 64 * np.dtype(float).itemsize


def measure_scoring_shuffle(spark, data_dir: str, model: str) -> float:
    """Score all papers, verify the logits, and return shuffle volume in hidden vectors per paper."""
    data = dense(data_dir)
    tables = Tables(spark, data_dir)
    network, weights = scoring.load_model(tables, model)
    scorer = GraphScorer(network, load_graph(tables, network.relations))
    with shuffled_bytes(spark) as bytes_written:
        actual = scorer.logits(
            weights, *scoring.load_scorer_inputs(tables, network, "train")
        ).toArrow()
    expected = DenseNetwork(data, model).logits(data.codes("train"))
    assert_close(collect_columns_by_id(actual, data.ids)["logits"], expected)
    return bytes_written[0] / (len(data.ids) * VECTOR_BYTES)


def test_self_loop_messages_are_not_shuffled(spark, medium_dir):
    assert measure_scoring_shuffle(spark, medium_dir, "relation_attn") < 16.5


def test_self_terms_in_later_layers_are_not_shuffled(spark, medium_dir):
    assert measure_scoring_shuffle(spark, medium_dir, "relation_sage") < 13


def test_input_assembly_and_projection_are_colocated(spark, medium_dir):
    assert measure_scoring_shuffle(spark, medium_dir, "label_sage") < 9.5


def test_scaling_fit_on_separate_tables_matches_fit_on_joined_tables(spark, data_dir):
    tables = Tables(spark, data_dir)
    *_, actual = scoring.load_scorer_inputs(tables, get_network("label_sage"), "train")
    expected = InputScaling.fit(load_raw_inputs(tables), None, "none")
    assert_close(
        [actual.means, actual.deviations], [expected.means, expected.deviations], 1e-12
    )
    assert [std == 0 for std in actual.deviations] == [
        std == 0 for std in expected.deviations
    ]


def measure_layer_shuffle(spark, data_dir: str, job) -> float:
    outputs_df = job(spark, data_dir)
    with shuffled_bytes(spark) as bytes_written:
        n_papers = len(outputs_df.toArrow())
    return bytes_written[0] / (n_papers * VECTOR_BYTES)


def test_edge_counts_are_joined_before_features(spark, medium_dir):
    assert measure_scoring_shuffle(spark, medium_dir, "label_conv") < 10


def test_single_partition_batch_outputs_are_not_shuffled(spark, small_dir, capsys):
    outputs_df = scoring.conv_on_train_blocks(spark, small_dir, batch_size=16)
    outputs_df.explain()
    downstream_plan, _ = capsys.readouterr().out.split("FlatMapCoGroupsInArrow")
    assert "Exchange" not in downstream_plan and "Sort" not in downstream_plan
    keys = outputs_df.select("batch_id", "layer", "node_idx").collect()
    assert len(set(keys)) == len(keys) > 0
