"""Byte-level BPE that encodes each distinct word in the corpus only once.

1. *Explode.* Each block of documents is dictionary-encoded into its distinct pre-tokens ("words")
   and the word index at every position. Blocks are stored bucketed, and never shuffled afterwards.
2. *Shuffle and encode.* Words are hash-partitioned into buckets, where each is encoded once. Words
   are deduplicated within each block, so frequent words do not cause skew. The number of buckets is
   derived from a cardinality sketch of the corpus's words.
3. *Join back and reassemble.* The token ids are joined back to their block and gathered by
   position.

One row per position would shuffle several times the size of the corpus, so the data for each
(block, bucket) pair is sent as a single row of packed arrays.
"""

import base64
import math
from array import array
from dataclasses import dataclass
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, monotonically_increasing_id

from nodeprop.llm.arrays import (
    Batches,
    binary_array,
    compress,
    concatenate_runs,
    expand,
    list_array,
    list_offsets,
    lengths_to_offsets,
    to_python_list,
    get_string_buffers,
    rebatch_by_size,
)
from nodeprop.llm.frames import select_id_and_text
from nodeprop.llm.pretokens import SPLIT_PATTERN, split_into_chunks
from nodeprop.session import get_shuffle_partitions
from nodeprop.sources.workspace import materialize_bucketed

BLOCK_BYTES = 16 * 2**20
MAX_VOCABULARY = 2**20
# Size of the per-task LRU cache of encoded words. Buckets are sized for half as many distinct
# words. Above this limit, a task re-encodes evicted words rather than running out of memory.
REMEMBERED_WORDS = 2**20
# Size of the k-minimum-values sketch, which estimates distinct words with a 6% standard error.
SKETCH_HASHES = 256
_ROWS_PER_BATCH = 512

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_BLOCK_SCHEMA = """
    doc_ids array<long>, n_positions binary, positions binary,
    lengths binary, letters binary, hashes binary, sketch array<long>
"""


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to rank. The rank is both the token id and its merge priority."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if len(self.ranks) > MAX_VOCABULARY:
            raise ValueError(
                f"more than {MAX_VOCABULARY} tokens are too many to broadcast"
            )
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @classmethod
    def from_rank_file(cls, content: bytes) -> "Vocabulary":
        """Parse a rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in content.splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def token_bytes(self) -> pa.RecordBatch:
        ids = pa.array(self.ranks.values(), pa.int32())
        return pa.record_batch({"id": ids, "bytes": list(self.ranks)})


def apply_bpe_merges(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Repeatedly merge the lowest-rank adjacent pair, leftmost first, in O(n log n) for n bytes."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Parts are indexed by start offset. A part's end is 0 once it is merged into its predecessor.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    pair_ranks = (get_rank(word[i : i + 2]) for i in range(size - 1))
    merge_heap = [
        (rank, i, i + 2) for i, rank in enumerate(pair_ranks) if rank is not None
    ]
    heapify(merge_heap)
    while merge_heap:
        _, start, stop = heappop(merge_heap)
        middle = ends[start]
        if not 0 < middle < stop or ends[middle] != stop:
            continue
        ends[start], ends[middle], prev_starts[stop] = stop, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : stop])) is not None:
            heappush(merge_heap, (rank, prev_starts[start], stop))
        if stop < size and (rank := get_rank(word[start : ends[stop]])) is not None:
            heappush(merge_heap, (rank, start, ends[stop]))
    return [ranks[word[start:stop]] for start, stop in enumerate(ends) if stop]


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each row of `docs`, returning doc_id and `ids`, the token ids of its full text.

    There are no special tokens. Null and empty texts produce no ids. Rows are identified by
    position, so null and duplicate doc_ids pass through. Other columns are ignored. Invalid UTF-8
    is replaced with U+FFFD. `block_bytes` bounds task memory without affecting the result; a block
    grows as needed to fit a longer text. Empty input returns no rows.
    """
    cogrouped = _cogroup_blocks_with_ids(docs, vocabulary, block_bytes)
    return cogrouped.applyInArrow(
        lambda block, encoded_words: pa.Table.from_batches(
            _reassemble_documents(block, encoded_words)
        ),
        _ENCODED_SCHEMA,
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the `ids` column to bytes, adding or replacing the `decoded` column.

    The token lookup table is broadcast and hash-joined with each batch's ids, which avoids a
    shuffle and preserves order. Null arrays, null ids and unknown ids produce no bytes.
    """
    token_table = encoded_df.sparkSession.sparkContext.broadcast(
        vocabulary.token_bytes()
    )

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        batches = (
            ids.slice(start, _ROWS_PER_BATCH)
            for start in range(0, len(ids), _ROWS_PER_BATCH)
        )
        return pa.concat_arrays(
            [_concat_token_bytes(batch, token_table.value) for batch in batches]
        )

    return encoded_df.withColumn("decoded", decode("ids"))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Fuse `encode_documents` and `decode_documents` to avoid a second JVM-to-Python transfer."""
    token_table = docs.sparkSession.sparkContext.broadcast(vocabulary.token_bytes())

    def reassemble_and_decode(block: pa.Table, encoded_words: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            batch.append_column(
                "decoded", _concat_token_bytes(batch["ids"], token_table.value)
            )
            for batch in _reassemble_documents(block, encoded_words)
        )

    cogrouped = _cogroup_blocks_with_ids(docs, vocabulary, block_bytes)
    return cogrouped.applyInArrow(
        reassemble_and_decode, f"{_ENCODED_SCHEMA}, decoded binary"
    )


def _cogroup_blocks_with_ids(docs: DataFrame, vocabulary: Vocabulary, block_bytes: int):
    """Cogroup each exploded block with the token ids of its words."""
    explode = partial(_explode_blocks, block_bytes=block_bytes)
    exploded = select_id_and_text(docs).mapInArrow(explode, _BLOCK_SCHEMA)
    with_block_ids = exploded.withColumn("block", monotonically_increasing_id())
    blocks = materialize_bucketed(with_block_ids, ["block"], gather=False)
    n_buckets = _estimate_bucket_count(blocks)
    blocks = blocks.drop("sketch").withColumn("n_buckets", lit(n_buckets))

    bucketed_words = blocks.drop("doc_ids", "n_positions", "positions").mapInArrow(
        _partition_words, "block long, bucket int, lengths binary, letters binary"
    )
    encoded_words = bucketed_words.repartitionById(n_buckets, "bucket").mapInArrow(
        partial(
            _encode_words,
            ranks=docs.sparkSession.sparkContext.broadcast(vocabulary.ranks),
        ),
        "block long, bucket int, lengths binary, ids binary",
    )
    return (
        blocks.drop("lengths", "letters")
        .groupBy("block")
        .cogroup(encoded_words.groupBy("block"))
    )


def _explode_blocks(batches: Batches, block_bytes: int) -> Batches:
    for block in rebatch_by_size(batches, block_bytes):
        words, word_indices = _pretokenize(block["text"])
        # Python workers are reused, and would otherwise hold the hash tables' memory in later stages.
        pa.default_memory_pool().release_unused()
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_python_list(words)), np.uint64
        )
        hashes, (word_bytes, offsets) = (digests >> 1).astype(
            np.int64
        ), get_string_buffers(words)
        yield pa.record_batch(
            {
                "doc_ids": list_array([0, block.num_rows], block["doc_id"]),
                "n_positions": [compress(word_indices.value_lengths().to_numpy())],
                "positions": [compress(word_indices.flatten().to_numpy())],
                "lengths": [compress(np.diff(offsets))],
                "letters": [compress(word_bytes, np.uint8)],
                "hashes": [compress(hashes % 2**31)],
                "sketch": pa.array(
                    [np.sort(hashes)[:SKETCH_HASHES]], pa.list_(pa.int64())
                ),
            }
        )


def _estimate_bucket_count(blocks: DataFrame) -> int:
    """Choose enough buckets for each one's words to fit in cache, by a k-minimum-values estimate."""
    hashes = blocks.select(F.explode("sketch").alias("hash")).distinct()
    min_hashes = hashes.orderBy("hash").take(SKETCH_HASHES)
    n_words = len(min_hashes)
    if n_words == SKETCH_HASHES:
        n_words = (SKETCH_HASHES - 1) * 2**63 / min_hashes[-1].hash
    return max(
        math.ceil(2 * n_words / REMEMBERED_WORDS),
        get_shuffle_partitions(blocks.sparkSession),
    )


def _partition_words(batches: Batches) -> Batches:
    """Hash-partition each block's words, yielding one row per non-empty (block, bucket) pair."""
    for block in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        buckets = expand(block["hashes"]) % block["n_buckets"]
        words = _decompress_words(block["lengths"], block["letters"])
        word_bytes, offsets = get_string_buffers(
            words.take(np.argsort(buckets, kind="stable"))
        )
        bucket_ids, counts = np.unique(buckets, return_counts=True)
        bucket_offsets = [
            offsets[start : stop + 1]
            for start, stop in pairwise(lengths_to_offsets(counts))
        ]
        if bucket_offsets:
            yield pa.record_batch(
                {
                    "block": np.full(len(bucket_ids), block["block"]),
                    "bucket": bucket_ids,
                    "lengths": [compress(np.diff(bounds)) for bounds in bucket_offsets],
                    "letters": [
                        compress(word_bytes[bounds[0] : bounds[-1]], np.uint8)
                        for bounds in bucket_offsets
                    ],
                }
            )


def _decompress_words(lengths: bytes, letters: bytes) -> pa.Array:
    return binary_array(lengths_to_offsets(expand(lengths)), expand(letters, np.uint8))


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct pre-tokens, and each text as a list of indices into them."""
    chunks, chunk_offsets = split_into_chunks(texts)
    find_words = regex.compile(SPLIT_PATTERN).findall
    word_counts = []

    def split_chunk(chunk: bytes) -> list[str]:
        matches = find_words(chunk.decode(errors="replace"))
        word_counts.append(len(matches))
        return matches

    pretokens = chain.from_iterable(map(split_chunk, to_python_list(chunks.dictionary)))
    words = pa.array(pretokens, pa.binary()).dictionary_encode()
    indices_by_chunk = list_array(lengths_to_offsets(word_counts), words.indices)
    return words.dictionary, concatenate_runs(
        indices_by_chunk.take(chunks.indices), chunk_offsets
    )


def _encode_words(batches: Batches, ranks: Broadcast) -> Batches:
    rank_table = ranks.value

    @lru_cache(REMEMBERED_WORDS)
    def encode_word(word: bytes) -> bytes:
        return array("i", apply_bpe_merges(word, rank_table)).tobytes()

    for batch in batches:
        lengths, ids = [], []
        for word_lengths, word_bytes in zip(batch["lengths"], batch["letters"]):
            words = _decompress_words(word_lengths.as_py(), word_bytes.as_py())
            encoded = list(map(encode_word, to_python_list(words)))
            lengths.append(compress(np.fromiter(map(len, encoded), np.int64) // 4))
            ids.append(compress(np.frombuffer(b"".join(encoded), np.int32)))
        yield pa.record_batch(
            {
                "block": batch["block"],
                "bucket": batch["bucket"],
                "lengths": lengths,
                "ids": ids,
            }
        )


def _reassemble_documents(block: pa.Table, encoded_words: pa.Table) -> Batches:
    def decompress_column(table: pa.Table, column: str) -> np.ndarray:
        return np.concatenate(
            [np.empty(0, np.int32), *map(expand, table[column].to_pylist())]
        )

    encoded_words = encoded_words.sort_by("bucket")
    ids_in_bucket_order = list_array(
        lengths_to_offsets(decompress_column(encoded_words, "lengths")),
        decompress_column(encoded_words, "ids"),
    )
    buckets = decompress_column(block, "hashes") % block["n_buckets"][0].as_py()
    ids_by_word = ids_in_bucket_order.take(
        np.argsort(np.argsort(buckets, kind="stable"))
    )
    word_indices = list_array(
        lengths_to_offsets(decompress_column(block, "n_positions")),
        decompress_column(block, "positions"),
    )
    documents = pa.table({"doc_id": block["doc_ids"][0].values, "words": word_indices})
    for batch in documents.to_batches(_ROWS_PER_BATCH):
        ids = concatenate_runs(
            ids_by_word.take(batch["words"].flatten()), list_offsets(batch["words"])
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def _concat_token_bytes(ids: pa.ListArray, token_table: pa.RecordBatch) -> pa.Array:
    token_bytes = token_table["bytes"].take(
        pc.index_in(ids.flatten(), token_table["id"])
    )
    data, offsets = get_string_buffers(
        token_bytes.fill_null(b"") if token_bytes.null_count else token_bytes
    )
    return binary_array(offsets[list_offsets(ids)], data)
