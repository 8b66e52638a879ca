"""Deterministic, hash-based random number generation.

`rand()` depends on partitioning and changes when a task is retried. Hashing a salt, the seed and
the row's keys gives the same value on every run and on every cluster.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

RANDOM_BITS = 53


def random_bits(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniform integer of RANDOM_BITS bits. Different salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}/{seed}"), *keys), 64 - RANDOM_BITS)


def random_uniform(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniform double in [0, 1)."""
    return random_bits(salt, seed, *keys) / float(2**RANDOM_BITS)


def random_int_below(
    limit: Column | int, salt: str, seed: int, *keys: Column | str
) -> Column:
    """Return a uniform integer in [0, limit)."""
    return random_bits(salt, seed, *keys) % limit


def _splitmix64(seeds: np.ndarray, index: int) -> np.ndarray:
    """Return 63 bits of the SplitMix64 output at `index` for each seed (Steele et al., 2014)."""
    state = seeds.astype(np.uint64) + np.uint64(
        (index + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    state = (state ^ (state >> 27)) * 0x94D049BB133111EB
    return ((state ^ (state >> 31)) >> 1).astype(np.int64)


def uniform_by_id(ids: np.ndarray, *keys: int) -> np.ndarray:
    """Return a uniform double in [0, 1) for each id, determined only by the id and `keys`."""
    for key in (*keys, 0):
        ids = _splitmix64(ids, key)
    return (ids >> (63 - RANDOM_BITS)) / 2**RANDOM_BITS


def sample_distinct_integers(
    limits: np.ndarray, count: int, seeds: np.ndarray
) -> np.ndarray:
    """Sample `count` distinct integers uniformly below each row's limit, using Floyd's algorithm.

    Each row's sample is sorted ascending. It depends only on the row's own seed (from
    `random_bits`), not on the other rows in the batch.
    """
    samples = np.empty((count, len(limits)), np.int64)
    for i in range(count):
        upper_bound = limits - count + i
        candidate = _splitmix64(seeds, i) % (upper_bound + 1)
        samples[i] = np.where(
            (samples[:i] == candidate).any(axis=0), upper_bound, candidate
        )
    return np.sort(samples.T, axis=1)
