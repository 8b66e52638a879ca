"""Store token ids as one concatenated array with Elias-Fano encoded document boundaries.

The array is range-partitioned by doc_id into *parts*, one per task, and each part is split into
*segments* of a few megabytes. Parquet is used only as a container, so that Spark can commit the
files on any storage backend and retried tasks leave no partial output. Each write attempt gets its
own subdirectory of the store, and only the attempt marked complete is read. It holds two tables:

- `segments`: part, offset (token offset within the part), first_doc_id, last_doc_id, doc_ids,
  id_bytes (2 or 4), ids (little-endian, unsigned) and boundaries (`EliasFano.to_bytes` of each
  document's start offset and the last document's end offset).
- `parts`: part and part_start (global token offset of the part).
"""

import json
import os
from collections.abc import Iterable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from nodeprop.llm.arrays import (
    Batches,
    binary_array,
    list_array,
    list_offsets,
    lengths_to_offsets,
    to_python_list,
    get_string_buffers,
    rebatch_by_size,
)
from nodeprop.llm.elias_fano import EliasFano
from nodeprop.llm.frames import WRITE_SETTINGS, select_id_and_text
from nodeprop.llm.pretokens import ChunkCache, split_into_chunks
from nodeprop.session import get_default_parallelism, settings
from nodeprop.sources.files import Folder
from nodeprop.sources.workspace import PARQUET_OPTIONS

# Caps the size of the `parts` table: its running total is computed in a single task, and readers
# broadcast it.
MAX_PARTS = 2**20
_CHUNKS_PER_BATCH = 256
_COMPLETE_MARKER = "_COMPLETE"

_SEGMENT_SCHEMA = """
    offset long, first_doc_id long, last_doc_id long, doc_ids array<long>,
    n_tokens long, id_bytes long, ids binary, boundaries binary
"""


class ChunkEncoder:
    """Wraps a `tokenizers` tokenizer with a cache so each distinct text chunk is encoded once."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._added = [token.content for token in added_tokens.values()]
        self._splits_as_expected = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._memory = ChunkCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts to token ids.

        Texts that cannot be chunked safely, such as those with an added token, are encoded whole.
        """
        skip_chunking = np.full(len(texts), not self._splits_as_expected)
        for token in self._added:
            skip_chunking |= pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        unchunked_ids = self._encode_whole(
            texts.filter(skip_chunking).cast(pa.binary())
        )
        ids = pa.concat_arrays(
            [self._encode_in_chunks(texts.filter(~skip_chunking)), unchunked_ids]
        )
        return (
            ids.take(np.argsort(np.argsort(skip_chunking, kind="stable")))
            if skip_chunking.any()
            else ids
        )

    def _encode_in_chunks(self, texts: pa.Array) -> pa.ListArray:
        return self._memory.encode(*split_into_chunks(texts), self._encode_chunks)

    def _encode_whole(self, texts: pa.BinaryArray) -> pa.ListArray:
        return self._ask_library(_decode_utf8(texts), is_pretokenized=False)

    def _encode_chunks(self, chunks: pa.BinaryArray) -> pa.ListArray:
        """Encode chunks in batches, recovering chunk boundaries from the tokens' byte lengths."""
        words = _decode_utf8(chunks)
        word_batches = (
            words[i : i + _CHUNKS_PER_BATCH]
            for i in range(0, len(words), _CHUNKS_PER_BATCH)
        )
        ids = self._ask_library(word_batches, is_pretokenized=True).flatten()
        _, chunk_starts = get_string_buffers(pa.array(words, pa.string()))
        token_starts = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        return list_array(np.searchsorted(token_starts, chunk_starts), ids)

    def _ask_library(self, inputs: Iterable, is_pretokenized: bool) -> pa.ListArray:
        options = {"is_pretokenized": is_pretokenized, "add_special_tokens": False}
        ids = [
            self._tokenizer.encode_batch_fast([sequence], **options)[0].ids
            for sequence in inputs
        ]
        offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
        return list_array(offsets, np.fromiter(chain.from_iterable(ids), np.int32))


def _decode_utf8(values: pa.BinaryArray) -> list[str]:
    return [value.decode(errors="replace") for value in to_python_list(values)]


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer is lossless and splits raw text with the ByteLevel regex."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not definition.get("normalizer")
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int = 0,
    part_bytes: int = 48 * 2**20,
    segment_bytes: int = 4 * 2**20,
) -> None:
    """Write each text's token ids, followed by `end_id`, to a new store in ascending doc_id order.

    Parts and segments cover about `part_bytes` and `segment_bytes` of text. Null and empty texts
    produce only `end_id`. Every row is written: null doc_ids sort first, and duplicate doc_ids are
    ordered by a hash of the text. Texts are never split or truncated, and empty input produces an
    empty store. Other columns are ignored. Raises FileExistsError if `path` already holds a
    complete store; a failed write can be retried.
    """
    spark = docs.sparkSession
    texts_df = select_id_and_text(docs)
    store = Folder(spark, path)
    if _find_completed_attempt(store):
        raise FileExistsError(f"{path} already holds token files")
    attempt_dir = Folder(spark, store.child(store.add_folder("attempt")))
    n_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_parts = min(
        max(n_bytes // part_bytes + 1, get_default_parallelism(spark)), MAX_PARTS
    )
    keyed_df = texts_df.withColumn("version", xxhash64("text"))
    partitioned_df = keyed_df.repartitionByRange(n_parts, "doc_id", "version")
    encode_partition = partial(
        _encode_segments,
        definition=spark.sparkContext.broadcast(tokenizer_json),
        end_id=end_id,
        segment_bytes=segment_bytes,
    )
    segments_df = partitioned_df.sortWithinPartitions("doc_id", "version").mapInArrow(
        encode_partition, _SEGMENT_SCHEMA
    )
    output_df = segments_df.withColumn("part", spark_partition_id())
    with settings(spark, WRITE_SETTINGS):
        output_df.write.options(**PARQUET_OPTIONS).parquet(
            attempt_dir.child("segments")
        )

    part_sizes_df = (
        _segments(spark, attempt_dir.path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    part_sizes_df.select("part", part_start.alias("part_start")).write.parquet(
        attempt_dir.child("parts")
    )
    attempt_dir.mark(_COMPLETE_MARKER)


def _find_completed_attempt(store: Folder) -> str | None:
    completed_attempts = (
        name for name in store.names() if store.has(f"{name}/{_COMPLETE_MARKER}")
    )
    return next(map(store.child, completed_attempts), None)


def _encode_segments(
    batches: Batches, definition: Broadcast, end_id: int, segment_bytes: int
) -> Batches:
    encoder = ChunkEncoder(definition.value)
    offset = 0
    for block in rebatch_by_size(batches, segment_bytes):
        encoded = encoder.encode(block["text"])
        offsets = list_offsets(encoded)
        ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], end_id)
        id_bytes = 2 if ids.max() < 2**16 else 4
        yield pa.record_batch(
            {
                "offset": [offset],
                "first_doc_id": pa.array([pc.min(block["doc_id"]).as_py()], pa.int64()),
                "last_doc_id": block["doc_id"][-1:],
                "doc_ids": list_array([0, block.num_rows], block["doc_id"]),
                "n_tokens": [len(ids)],
                "id_bytes": [id_bytes],
                "ids": [ids.astype(f"<u{id_bytes}").tobytes()],
                "boundaries": [
                    EliasFano.encode(offsets + np.arange(len(offsets))).to_bytes()
                ],
            }
        )
        offset += len(ids)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SEGMENT_SCHEMA}, part int").parquet(f"{path}/segments")


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per stored document, with doc_id, start, n_tokens and ids.

    `start` is the global token offset and `ids` is little-endian uint32. `between` restricts the
    result to an inclusive doc_id range: segments outside it are pruned, and boundaries are decoded
    only for the matching documents.
    """
    attempt_path = _find_completed_attempt(Folder(spark, path))
    if attempt_path is None:
        raise FileNotFoundError(f"{path} holds no complete token files")
    segments_df = _segments(spark, attempt_path)
    if between:
        overlaps_range = (col("last_doc_id") >= between[0]) & (
            col("first_doc_id") <= between[1]
        )
        segments_df = segments_df.filter(overlaps_range)
    parts_df = spark.read.schema("part int, part_start long").parquet(
        f"{attempt_path}/parts"
    )
    return segments_df.join(broadcast(parts_df), "part").mapInArrow(
        partial(_split_segments, between=between),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _split_segments(batches: Batches, between: tuple[int, int] | None) -> Batches:
    for segment in (row for batch in batches for row in batch.to_struct_array()):
        doc_ids = segment["doc_ids"].values
        start, stop = 0, len(doc_ids)
        if between:
            non_null_ids = doc_ids.drop_null().to_numpy()
            start = doc_ids.null_count + int(np.searchsorted(non_null_ids, between[0]))
            stop = max(
                start,
                doc_ids.null_count
                + int(np.searchsorted(non_null_ids, between[1], "right")),
            )
        doc_offsets = EliasFano.from_bytes(segment["boundaries"].as_py()).select(
            start, stop + 1
        )
        segment_tokens = np.frombuffer(
            segment["ids"].as_buffer(), f"<u{segment['id_bytes']}"
        )
        ids = segment_tokens[doc_offsets[0] : doc_offsets[-1]].astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:stop],
                "start": segment["part_start"].as_py()
                + segment["offset"].as_py()
                + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids": binary_array(4 * (doc_offsets - doc_offsets[0]), ids),
            }
        )
