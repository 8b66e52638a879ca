"""Cube method sampling (Deville and Tillé, 2004), balanced on unit count and total size."""

import numpy as np

# The flight phase stops once few enough units are undecided to enumerate all their roundings.
MAX_LANDING_UNITS = 12
_ROUNDING_TOLERANCE = 1e-9


def run_flight_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move all but at most MAX_LANDING_UNITS of the fractional inclusion probabilities to 0 or 1.

    Each step moves three undecided units along the null space of both constraints until one of them
    reaches a face of the cube. This preserves both totals and each unit's expected probability.
    """
    updated = probabilities.tolist()
    weights = sizes.tolist()
    draws = iter(rng.random(len(updated)).tolist())
    active_units, n_undecided = [], len(updated)
    for unit in range(len(updated)):
        if n_undecided <= MAX_LANDING_UNITS:
            break
        active_units.append(unit)
        if len(active_units) < 3:
            continue
        a, b, c = (weights[i] for i in active_units)
        # The cross product of (1, 1, 1) and the sizes is orthogonal to both.
        direction = (1, -1, 0) if a == b == c else (b - c, c - a, a - b)
        moves = [(i, slope) for i, slope in zip(active_units, direction) if slope]
        max_forward = min(((slope > 0) - updated[i]) / slope for i, slope in moves)
        max_backward = min((updated[i] - (slope < 0)) / slope for i, slope in moves)
        step = (
            max_forward
            if next(draws) * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for i, slope in moves:
            updated[i] += step * slope
            if not _ROUNDING_TOLERANCE < updated[i] < 1 - _ROUNDING_TOLERANCE:
                updated[i] = float(round(updated[i]))
                active_units.remove(i)
                n_undecided -= 1
    return np.array(updated)


def run_landing_phase(probabilities: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining fractional probabilities to minimize the error in total size and count.

    A count within one of its expectation is not penalized. Beyond that, an error of one unit costs
    as much as missing the total size by the median undecided unit's size. For these last units,
    balance takes priority over exact inclusion probabilities.
    """
    undecided = np.flatnonzero((probabilities > 0) & (probabilities < 1))
    if not len(undecided):
        return probabilities
    roundings = (
        np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided))
    ) & 1
    deltas = roundings - probabilities[undecided]
    size_error = deltas @ sizes[undecided] / max(np.median(sizes[undecided]), 1)
    count_error = np.maximum(np.abs(deltas.sum(axis=1)) - 1, 0)
    rounded = probabilities.copy()
    rounded[undecided] = roundings[np.argmin(size_error**2 + count_error**2)]
    return rounded
