"""Align two tokenizations of a batch of texts with a vectorized two-pointer merge.

A *link* is a pair of an A token and a B token whose byte ranges overlap. In text order, each link's
*step* records whether its A token, its B token or both end next. The steps fully determine the
alignment. A *group boundary* is where both end, and the tokens between two of them form a *group*.
"""

import numpy as np

from nodeprop.llm.arrays import concatenate_ranges

A_ENDS, B_ENDS = 1, 2
GROUP_BOUNDARY = A_ENDS | B_ENDS

# Split long texts into lanes of this many A tokens, each with its own pointer pair, so that one
# long text does not become a straggler.
TOKENS_PER_LANE = 500


def merge_token_boundaries(
    a_bounds: np.ndarray,
    b_bounds: np.ndarray,
    a_offsets: np.ndarray,
    b_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the steps of all links and the offset at which each text's steps start.

    The texts are concatenated. Token i covers the non-empty byte range from bounds[i] to
    bounds[i + 1], and the tokens of text t start at offsets[t].
    """
    n_lanes = -(-np.diff(a_offsets) // TOKENS_PER_LANE)
    a_starts = np.repeat(
        a_offsets[:-1], n_lanes
    ) + TOKENS_PER_LANE * concatenate_ranges(0 * n_lanes, n_lanes)
    b_starts = np.searchsorted(b_bounds, a_bounds[a_starts], "right") - 1
    state = np.stack([a_starts, b_starts, np.append(a_starts, a_offsets[-1])[1:]])

    # The sum of the two pointers strictly increases with each link, so it is a unique output index.
    steps = np.zeros(a_offsets[-1] + b_offsets[-1], np.uint8)
    a_ends, b_ends = a_bounds[1:], b_bounds[1:]
    while state.shape[1]:
        a, b, stop = state
        end_diff = a_ends[a] - b_ends[b]
        advance_a = end_diff <= 0
        advance_b = end_diff >= 0
        steps[a + b] = A_ENDS * advance_a + B_ENDS * advance_b
        a += advance_a
        b += advance_b
        if not (is_active := a < stop).all():
            state = state.compress(is_active, axis=1)
    step_indices = np.flatnonzero(steps)
    return steps[step_indices], np.searchsorted(step_indices, a_offsets + b_offsets)


def get_linked_token_indices(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the A token index and the B token index of each link."""
    advance_a = (steps & A_ENDS) > 0
    advance_b = (steps & B_ENDS) > 0
    return np.cumsum(advance_a) - advance_a, np.cumsum(advance_b) - advance_b
