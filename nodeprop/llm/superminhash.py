"""Shingle sets and SuperMinHash signatures (Ertl, 2017) for a batch of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nodeprop.llm.arrays import lengths_to_offsets, mix64
from nodeprop.llm.words import Words, hash_ngrams

# Limits how many per-element permutations are held in memory at once.
_ELEMENTS_PER_BATCH = 2**16
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_EMPTY = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes as a flat array plus offsets.

    ASCII letters are lowercased. A text with fewer than `width` words yields a single shingle,
    and a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingles = hash_ngrams(word_hashes, width)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(shingles[start : end - width + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
        else:
            sets.append(hash_ngrams(word_hashes[start:end], max(end - start, 1)))
    return np.concatenate(sets), lengths_to_offsets(
        [len(elements) for elements in sets]
    )


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, n_slots: int, seed: int
) -> np.ndarray:
    """Compute a SuperMinHash signature for each set, as one row of `n_slots` values.

    The probability that two sets match in a slot equals their Jaccard similarity. Each element
    draws its own permutation of the slots and gives the slot at rank j a candidate value of j plus
    a uniform fraction; each slot keeps its minimum. Because an element assigns each rank to only
    one slot, the slots are negatively correlated, which gives a lower variance than MinHash.
    """
    signatures = np.full((len(offsets) - 1, n_slots), _EMPTY)
    set_ids = np.repeat(np.arange(len(signatures)), np.diff(offsets))
    rng_seeds = mix64(elements.view(np.uint64) ^ mix64(np.array([seed])))
    for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
        batch = slice(start, start + _ELEMENTS_PER_BATCH)
        first, last = set_ids[batch][[0, -1]]
        _update_signatures(
            signatures[first : last + 1], set_ids[batch] - first, rng_seeds[batch]
        )
    return signatures


def _update_signatures(
    signatures: np.ndarray, set_ids: np.ndarray, rng_seeds: np.ndarray
) -> None:
    """Update `signatures` in place with a Fisher-Yates shuffle vectorized across elements.

    Values are encoded as rank * 2**32 + fraction.
    """
    n_slots = signatures.shape[1]
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(set_ids)
    )
    row_offsets = np.arange(len(set_ids)) * n_slots
    for rank in range(n_slots):
        random_bits = mix64(rng_seeds + np.uint64(rank * _SPLITMIX_INCREMENT % 2**64))
        swap_idx = (
            row_offsets
            + rank
            + (((random_bits >> 32) * (n_slots - rank)) >> 32).view(np.int64)
        )
        slots = permutations[swap_idx]
        permutations[swap_idx] = permutations[row_offsets + rank]
        candidates = (random_bits & 0xFFFFFFFF) | np.uint64(rank << 32)
        np.minimum.at(signatures.reshape(-1), set_ids * n_slots + slots, candidates)

        # Early stopping: later ranks cannot lower a signature whose slots are all at or below
        # this rank.
        is_active = ((signatures.max(axis=1) >> 32) > rank)[set_ids]
        set_ids = set_ids[is_active]
        rng_seeds = rng_seeds[is_active]
        row_offsets = row_offsets[is_active]
        if not len(set_ids):
            return


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one hash per LSH band of each signature, seeded with the band number."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = mix64(np.arange(1, n_bands + 1))
    for slot in range(bands.shape[2]):
        keys = mix64(keys ^ bands[:, :, slot])
    return keys.view(np.int64)
