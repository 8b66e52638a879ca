"""Pooling functions that aggregate the messages on a node's incoming edges.

Each runs in two phases, like a Spark aggregate: `partial` aggregates the edges within one task, and
`finish` merges the partial aggregates of a node whose edges span several tasks.
"""

import math
from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np

from nodeprop.functions.segments import LocalEdges, Segments
from nodeprop.models.architectures import Conv, Layer
from nodeprop.models.layers import ATTENTION_SLOPE


class Pooling(Protocol):
    width: int
    dtype: type

    def partial(self, edges: LocalEdges, messages: np.ndarray) -> np.ndarray:
        """Aggregate messages of type `dtype` into one row per destination."""

    def finish(self, segments: Segments, partials: np.ndarray) -> np.ndarray:
        """Merge partial aggregates into one row of `width` values per node, or zeros if it has none."""


@dataclass(frozen=True)
class Slice:
    """The message columns `sent` to one task, and the pooling that task applies to them.

    If the pooling also needs a column of the destination's message, `asked` is its index, and the
    values are passed to `partial` as an extra argument.
    """

    pooling: Pooling
    sent: list[int]
    asked: int | None = None


class SlicedPooling(Protocol):
    width: int
    dtype: type

    def slices(self, slice_bytes: int) -> list[Slice]:
        """Split into independent slices of about `slice_bytes` whose outputs concatenate to the result."""


def _split_column_ranges(
    start: int, width: int, slice_bytes: int, dtype: type
) -> list[list[int]]:
    n_ranges = math.ceil(width / (slice_bytes // np.dtype(dtype).itemsize))
    return [
        columns.tolist()
        for columns in np.array_split(np.arange(start, start + width), n_ranges)
    ]


@dataclass(frozen=True)
class EdgeSum:
    """Sum of the messages, divided by the message count raised to `power`."""

    width: int
    power: float = 0.0
    dtype: type = np.float64

    def slices(self, slice_bytes):
        column_ranges = _split_column_ranges(0, self.width, slice_bytes, self.dtype)
        return [
            Slice(replace(self, width=len(columns)), columns)
            for columns in column_ranges
        ]

    def partial(self, edges, messages):
        totals = edges.incoming.sum(messages, edges.src, dtype=np.float64)
        return np.column_stack([totals, edges.incoming.sizes])

    def finish(self, segments, partials):
        totals = segments.sum(partials)
        return totals[:, :-1] / np.maximum(totals[:, -1:], 1) ** self.power


@dataclass(frozen=True)
class _HeadAttention:
    """Attention pooling for a column slice of one head. The last message column is the source score."""

    width: int
    dtype: type = np.float64

    def partial(self, edges, messages, dst_scores):
        scores = messages[edges.src, -1] + dst_scores[edges.dst]
        weights, log_sum_exp = edges.incoming.softmax(
            np.maximum(scores, ATTENTION_SLOPE * scores)
        )
        partials = edges.incoming.sum(messages, edges.src, weights)
        partials[:, -1] = log_sum_exp
        return partials

    def finish(self, segments, partials):
        weights, _ = segments.softmax(partials[:, -1])
        return segments.sum(partials[:, :-1], weights=weights)


@dataclass(frozen=True)
class EdgeAttention:
    """Per-head mean of the messages, weighted by the softmax of their attention scores."""

    width: int
    heads: int
    dtype: type = np.float64

    def slices(self, slice_bytes):
        head_width = self.width // self.heads
        src_score_offset = self.width
        dst_score_offset = self.width + self.heads
        return [
            Slice(
                _HeadAttention(len(columns)),
                [*columns, src_score_offset + head],
                dst_score_offset + head,
            )
            for head in range(self.heads)
            for columns in _split_column_ranges(
                head * head_width, head_width, slice_bytes, self.dtype
            )
        ]


def get_pooling(layer: Layer) -> SlicedPooling:
    if layer.conv == Conv.ATTENTION:
        return EdgeAttention(layer.pooled_width, layer.heads)
    return EdgeSum(layer.pooled_width, layer.in_degree_power)
