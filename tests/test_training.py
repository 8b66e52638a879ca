import logging
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pytest
from nodeprop.models.architectures import get_network
from nodeprop.models.blocks import Blocks
from nodeprop.operators.features import with_features
from nodeprop.session import settings
from tests.brute_force import DenseNetwork
from tests.helpers import (
    assert_close,
    assert_counts_near_expected,
    collect_columns_by_id,
)


def test_dropout_zeroes_expected_fraction_and_preserves_mean():
    ones = np.ones((200, 100))
    output, _ = Blocks({}, np.random.default_rng(2)).dropout(0.1)(ones)
    assert_counts_near_expected((output == 0).sum(), 2000, 1800)
    assert_close(np.unique(output), [0, 1 / 0.9])
    assert (Blocks({}).dropout(0.1)(ones)[0] == 1).all()


def val_accuracy(data, predictions_df) -> float:
    """Assert that the predictions are well-formed and return the accuracy on labelled validation papers."""
    eval_mask = np.isin(data.split, ["val", "test"])
    actual = collect_columns_by_id(predictions_df, data.ids[eval_mask])
    assert (actual["split"] == data.split[eval_mask]).all() and np.isfinite(
        actual["logits"]
    ).all()
    assert (actual["predicted"] == actual["logits"].argmax(axis=1)).all()
    return (actual["predicted"] == data.label[eval_mask])[
        data.labelled("val")[eval_mask]
    ].mean()


class DenseReplica(DenseNetwork):
    """Dense reference network that computes batch norm statistics over one replica's papers, `own`."""

    def __init__(self, data, weights, own):
        super().__init__(data, "label_sage", weights)
        self.tensors, self.own = weights, own

    def norm(self, block, h):
        normalized = (h - h[self.own].mean(axis=0)) / np.sqrt(
            h[self.own].var(axis=0) + 1e-5
        )
        return (
            normalized * self.tensors[f"{block}.scale"] + self.tensors[f"{block}.shift"]
        )


@pytest.mark.parametrize(
    "make",
    [
        lambda: get_network("label_sage", activation="step"),
        lambda: get_network("label_sage", block_degrees=True),
        lambda: get_network("label_attn", heads=(1, 2, 3)),
        lambda: get_network("label_conv", normalization="middle"),
    ],
)
def test_get_network_rejects_invalid_options(make):
    with pytest.raises(ValueError):
        make()
