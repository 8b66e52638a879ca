"""Test full-graph message passing against a dense matrix reference implementation."""

import numpy as np
import pyarrow.compute as pc
from pyspark.sql.functions import transform

from nodeprop.models.architectures import get_network
from nodeprop.operators.attention import edge_attention
from nodeprop.operators.features import with_features
from nodeprop.operators.graph import training_edges
from nodeprop.sources.tables import Tables
from tests.brute_force import DenseNetwork, dense
from tests.helpers import assert_close


def assert_attention_matches(result_df, data, x):
    actual = result_df.toPandas()
    assert len(actual) == 2 * np.count_nonzero(data.training)
    for head, rows in actual.groupby("head"):
        attention = np.zeros_like(data.training)
        attention[data.positions(rows["dst"]), data.positions(rows["src"])] = rows[
            "attention"
        ]
        expected, _ = DenseNetwork(data, "plain_attn").attention(
            "conv0", data.training, x, head
        )
        assert_close(attention, expected)


def test_attention_is_numerically_stable_for_large_scores(spark, odd_dir):
    data = dense(odd_dir)
    tables = Tables(spark, odd_dir)
    network = get_network("plain_attn")
    nodes_df = with_features(tables.papers, tables.features)
    nodes_df = nodes_df.withColumn("x", transform("x", lambda value: value * 4096.0))
    edges_df = training_edges(tables.citations, tables.papers)
    result_df = edge_attention(network, data.weights["plain_attn"], nodes_df, edges_df)
    assert_attention_matches(result_df, data, data.x * 4096)


def compute_relation_outputs(data):
    network = DenseNetwork(data, "relation_sage")
    return network, network.per_relation(
        network.sage, 0, network.inputs(data.codes("train"))
    )
