"""Split text into words on ASCII whitespace and hash word n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    regexp_replace,
    replace,
    trim,
)

from nodeprop.llm.arrays import list_offsets, to_python_list, concatenate_ranges, mix64
from nodeprop.llm.spans import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def normalize_whitespace(text: Column) -> Column:
    """Trim the text and collapse whitespace to single spaces. Null becomes an empty string.

    Two simple regexes are faster than one with alternation.
    """
    spaces_only = regexp_replace(text, r"[\x09-\x0D]", " ")
    return coalesce(trim(regexp_replace(spaces_only, "   *", " ")), lit(""))


def count_words(text: Column) -> Column:
    """Count words without allocating a string for each one. Returns 0 for null."""

    def count_normalized(normalized: Column) -> Column:
        n_spaces = octet_length(normalized) - octet_length(
            replace(normalized, lit(" "))
        )
        return (n_spaces + (normalized != "").cast("int")).cast("long")

    return let(normalize_whitespace(text), count_normalized)


def find_word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of each word in concatenated texts that start at `text_offsets`."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.append(True, is_space)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary[:-1] & ~is_space)


@dataclass(frozen=True)
class Words:
    """The words of several texts in one flat array. The words of text i start at offsets[i]."""

    values: pa.BinaryArray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls(word_lists.flatten().cast(pa.binary()), list_offsets(word_lists))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        encoded = self.values.dictionary_encode()
        vocab_hashes = map(xxhash.xxh3_64_intdigest, to_python_list(encoded.dictionary))
        return np.fromiter(vocab_hashes, np.uint64, len(encoded.dictionary))[
            encoded.indices.to_numpy()
        ]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window of `width` words."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(n_windows)), n_windows), concatenate_ranges(
            self.offsets[:-1], n_windows
        )


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each full window of `width` consecutive words."""
    n_ngrams = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:n_ngrams].copy()
    for shift in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[shift : shift + n_ngrams]
    return mix64(hashes).view(np.int64)
