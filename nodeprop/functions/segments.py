"""Segment reductions (grouped aggregations) over the edges within one task."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Number of rows gathered per block, small enough to fit in the CPU cache.
_BLOCK_ROWS = 2048


class Segments:
    """Rows grouped by a segment id in 0..n-1. The `owner` attribute holds each row's segment id.

    Segments of equal size are processed together as one dense block, which is several times
    faster than `np.add.reduceat` or `np.add.at` on vectors.
    """

    def __init__(self, segment_ids: np.ndarray, n_segments: int):
        self.owner = segment_ids
        self.sizes = np.bincount(segment_ids, minlength=n_segments)
        row_order = np.argsort(segment_ids, kind="stable")
        starts = np.cumsum(self.sizes) - self.sizes
        size_order = np.argsort(self.sizes, kind="stable")
        sizes, size_starts = np.unique(self.sizes[size_order], return_index=True)
        self.blocks = []
        for size, segments in zip(sizes, np.split(size_order, size_starts[1:])):
            if size:
                segment_rows = row_order[starts[segments, None] + np.arange(size)]
                step = max(1, _BLOCK_ROWS // size)
                chunks = [
                    slice(start, start + step)
                    for start in range(0, len(segments), step)
                ]
                self.blocks += [
                    (segments[chunk], segment_rows[chunk]) for chunk in chunks
                ]

    def sum(self, values, index=None, weights=None, dtype=None) -> np.ndarray:
        """Sum `weights[r] * values[index[r]]` over the rows r of each segment."""
        values = np.ascontiguousarray(values)
        totals = np.zeros((len(self.sizes), *values.shape[1:]), dtype or values.dtype)
        for segments, rows in self.blocks:
            gathered = values.take(rows if index is None else index.take(rows), axis=0)
            if weights is None:
                totals[segments] = gathered.sum(axis=1, dtype=totals.dtype)
            else:
                totals[segments] = np.einsum(
                    "ok...,ok...d->o...d", weights[rows], gathered
                )
        return totals

    def dot(self, segment_values, values, index) -> np.ndarray:
        """For each row r, return the dot product of its segment's vector and `values[index[r]]`."""
        values = np.ascontiguousarray(values)
        products = np.empty((len(self.owner), *values.shape[1:-1]), values.dtype)
        for segments, rows in self.blocks:
            gathered = values.take(index.take(rows), axis=0)
            products[rows] = np.einsum(
                "o...d,ok...d->ok...", segment_values[segments], gathered
            )
        return products

    def softmax(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the softmax of `scores` within each segment, and each segment's log-sum-exp."""
        scores = np.ascontiguousarray(scores)
        probs = np.empty_like(scores)
        log_sum_exp = np.full(
            (len(self.sizes), *scores.shape[1:]), -np.inf, scores.dtype
        )
        for segments, rows in self.blocks:
            block = scores.take(rows, axis=0)
            max_score = block.max(axis=1, keepdims=True)
            exp_scores = np.exp(block - max_score)
            total = exp_scores.sum(axis=1, keepdims=True)
            probs[rows] = exp_scores / total
            log_sum_exp[segments] = (max_score + np.log(total))[:, 0]
        return probs, log_sum_exp


@dataclass
class LocalEdges:
    """Edges between the rows of a matrix whose first `n_dst` rows are the destination nodes."""

    src: np.ndarray
    dst: np.ndarray
    n_src: int
    n_dst: int
    weight: np.ndarray | None = None

    @cached_property
    def incoming(self) -> Segments:
        return Segments(self.dst, self.n_dst)

    @cached_property
    def outgoing(self) -> Segments:
        return Segments(self.src, self.n_src)
