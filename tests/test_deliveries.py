"""Test that vectors are shuffled to their blocks losslessly and with low shuffle volume."""

import numpy as np
import pytest
from nodeprop.functions.matrices import compress, decompress
from nodeprop.operators.graph import Graph
from tests.test_scoring_volume import measure_scoring_shuffle

RNG = np.random.default_rng(0)
MATRICES = {
    "distinct": RNG.normal(size=(700, 9)),
    "few values": RNG.choice([0.0, -0.0, np.nan, np.inf, 0.1], (700, 9)).astype(
        np.float32
    ),
    "256 values": np.arange(256.0).repeat(12).reshape(-1, 3),
    "ids": np.array([[-(2**63)], [2**63 - 1]]),
    "strided": RNG.normal(size=(50, 8))[:, ::2],
    "no rows": np.empty((0, 4)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_compression_is_lossless(name):
    matrix = MATRICES[name]
    actual = decompress(compress(matrix), matrix.dtype)
    assert actual.shape == matrix.shape and actual.tobytes() == matrix.tobytes()


def test_embeddings_are_shuffled_directly_to_blocks(spark, medium_dir):
    assert measure_scoring_shuffle(spark, medium_dir, "label_sage") < 7.3


def test_normalized_network_inputs_are_compressed(spark, medium_dir):
    assert measure_scoring_shuffle(spark, medium_dir, "label_conv") < 7.5
