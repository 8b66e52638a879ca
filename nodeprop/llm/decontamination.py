"""Find benchmark text in a training corpus with suffix arrays, and remove the affected documents.

The corpus is split into *shards* of a few megabytes, each with a word-level suffix array. Every
suffix of every benchmark item is binary-searched in every shard to find its longest verbatim match.
A match qualifies if it has at least `window` words or covers the whole of a shorter item. Words are
compared by value rather than by hash, and no text is shuffled.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Positions
are zero-based word offsets.

The benchmark is broadcast in size-bounded batches called *waves*. If there are several, the shards
are materialized and then searched once per wave.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    flatten,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from nodeprop.llm.arrays import (
    Batches,
    binary_array,
    list_array,
    lengths_to_offsets,
    pack_arrays,
    concatenate_ranges,
    find_run_bounds,
    get_string_buffers,
    rebatch_by_size,
    unpack_arrays,
)
from nodeprop.llm.frames import select_id_and_text, materialize
from nodeprop.llm.spans import merge_overlaps
from nodeprop.llm.suffix_array import (
    NO_SYMBOL,
    SuffixArray,
    SuffixSearch,
    range_minimum,
)
from nodeprop.llm.words import Words
from nodeprop.operators.numbering import with_running_totals
from nodeprop.session import get_shuffle_partitions

WINDOW_WORDS = 10
SHARD_BYTES = 2 * 2**20

# Maximum benchmark text per wave. A wave can exceed this limit by one item.
WAVE_BYTES = 8 * 2**20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

_HIT_SCHEMA = """
    number long, doc_id long, n_words long, spans array<struct<start: int, end: int>>,
    item_ids array<string>
"""
_MATCH_SCHEMA = "item_id string, item_start long, n_words long, doc_id long, start long"


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the normalized, dictionary-encoded words of all texts and each text's word count."""
    data, offsets = get_string_buffers(texts)
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    words = Words.of(binary_array(offsets, normalized).view(pa.string()))
    return words.values.dictionary_encode(), words.counts


@dataclass(frozen=True)
class _Items:
    """A wave's concatenated items, each terminated by NO_SYMBOL. Item i starts at `offsets[i]`."""

    item_ids: pa.DictionaryArray
    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    window_at: np.ndarray

    @classmethod
    def of(cls, wave: pa.Table, window: int) -> "_Items":
        words, counts = _dictionary_encode_words(wave["text"].combine_chunks())
        codes = np.insert(words.indices.to_numpy(), np.cumsum(counts), NO_SYMBOL)
        window_sizes = np.repeat(counts.clip(1, window).astype(np.int32), counts + 1)
        item_ids = wave["item_id"].combine_chunks().dictionary_encode()
        return cls(
            item_ids,
            words.dictionary,
            codes,
            lengths_to_offsets(counts + 1),
            window_sizes,
        )


@dataclass(frozen=True)
class _Shard:
    """Concatenated documents, each ending in a unique sentinel. Document i starts at offsets[i]."""

    doc_ids: pa.Array
    vocabulary: pa.Array
    offsets: np.ndarray
    suffixes: SuffixArray

    @classmethod
    def build(cls, doc_ids: pa.Array, texts: pa.Array) -> "_Shard":
        words, counts = _dictionary_encode_words(texts)
        sentinels = len(words.dictionary) + np.arange(len(counts))
        symbols = np.insert(words.indices.to_numpy(), np.cumsum(counts), sentinels)
        return cls(
            doc_ids,
            words.dictionary,
            lengths_to_offsets(counts + 1),
            SuffixArray.build(symbols),
        )

    def to_row(self) -> pa.RecordBatch:
        vocab_data, vocab_offsets = get_string_buffers(self.vocabulary)
        arrays = {
            "letters": vocab_data,
            "bounds": vocab_offsets,
            "offsets": self.offsets,
        }
        packed = pack_arrays(
            **arrays, order=self.suffixes.order, firsts=self.suffixes.firsts
        )
        doc_ids = list_array([0, len(self.doc_ids)], self.doc_ids)
        return pa.record_batch({"doc_ids": doc_ids, "arrays": [packed]})

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> "_Shard":
        arrays = unpack_arrays(row["arrays"].as_py())
        vocabulary = binary_array(arrays["bounds"], arrays["letters"])
        suffixes = SuffixArray(arrays["order"], arrays["firsts"])
        return cls(row["doc_ids"].values, vocabulary, arrays["offsets"], suffixes)

    def search(self, items: _Items) -> SuffixSearch:
        symbols = (
            pc.index_in(items.vocabulary, self.vocabulary)
            .fill_null(NO_SYMBOL)
            .to_numpy()
        )
        return SuffixSearch(self.suffixes, np.append(symbols, NO_SYMBOL)[items.codes])


def _locate_positions(
    positions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert positions in concatenated texts to (text index, offset within the text)."""
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    return text_indices, positions - offsets[text_indices]


def _find_long_matches(search: SuffixSearch, items: _Items):
    """Return the start, match length and interval of benchmark suffixes with a qualifying match."""
    lengths, intervals = search.longest(np.arange(len(items.codes)))
    starts = np.flatnonzero(lengths >= items.window_at)
    return starts, lengths[starts], intervals[starts]


def _find_longest_shard_matches(shard: _Shard, items: _Items) -> pa.RecordBatch:
    """Return each benchmark suffix's longest qualifying match in a shard, as _MATCH_SCHEMA rows."""
    starts, lengths, intervals = _find_long_matches(shard.search(items), items)
    doc_id_order = pc.sort_indices(shard.doc_ids, null_placement="at_start").to_numpy()
    doc_indices, doc_positions = _locate_positions(shard.suffixes.order, shard.offsets)
    first_occurrences = range_minimum(
        np.argsort(doc_id_order)[doc_indices] << 32 | doc_positions, intervals
    )
    item_indices, item_starts = _locate_positions(starts, items.offsets)
    return pa.record_batch(
        {
            "item_id": items.item_ids.take(item_indices).dictionary_decode(),
            "item_start": item_starts,
            "n_words": lengths,
            "doc_id": shard.doc_ids.take(doc_id_order[first_occurrences >> 32]),
            "start": first_occurrences % 2**32,
        }
    )


def _find_shard_hits(shard: _Shard, items: _Items) -> pa.RecordBatch:
    """Find every occurrence of each qualifying match's first window, as _HIT_SCHEMA rows."""
    search = shard.search(items)
    starts, _, _ = _find_long_matches(search, items)
    widths, intervals = search.longest(starts, limits=items.window_at[starts])
    # Deduplicate windows shared by several items, so their occurrences are listed only once.
    windows, window_indices = np.unique(
        np.column_stack([intervals, widths]), False, True, axis=0
    )
    low, high, width = windows.T
    positions = shard.suffixes.order[concatenate_ranges(low, high - low)]
    occurrence_windows = np.repeat(np.arange(len(windows)), high - low)

    item_codes = items.item_ids.indices.fill_null(NO_SYMBOL).to_numpy()
    match_items = item_codes[_locate_positions(starts, items.offsets)[0]]
    doc_window_pairs = _distinct_pairs(
        _locate_positions(positions, shard.offsets)[0], occurrence_windows
    )
    window_item_pairs = _distinct_pairs(
        window_indices.ravel()[match_items >= 0], match_items[match_items >= 0]
    )
    offsets, doc_items = _join_documents_to_items(
        doc_window_pairs, window_item_pairs, len(shard.doc_ids)
    )
    return pa.record_batch(
        {
            "number": np.arange(len(shard.doc_ids)),
            "doc_id": shard.doc_ids,
            "n_words": np.diff(shard.offsets) - 1,
            "spans": _merge_covered_spans(
                positions, positions + width[occurrence_windows], shard.offsets
            ),
            "item_ids": list_array(offsets, items.item_ids.dictionary.take(doc_items)),
        }
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 2**32)


def _join_documents_to_items(
    doc_window_pairs: tuple, window_item_pairs: tuple, n_documents: int
):
    """Join sorted (document, window) and (window, item) pairs into per-document offsets and items.

    Processes one document at a time, since the full join can be far larger than the deduplicated
    result.
    """
    (documents, windows), (item_windows, items) = doc_window_pairs, window_item_pairs
    begin, end = (
        np.searchsorted(item_windows, windows, side) for side in ("left", "right")
    )
    counts = np.zeros(n_documents, np.int64)
    doc_items = [items[:0]]
    for first, last in zip(*find_run_bounds(documents)):
        doc_slice = slice(first, last + 1)
        doc_items.append(
            np.unique(
                items[
                    concatenate_ranges(
                        begin[doc_slice], end[doc_slice] - begin[doc_slice]
                    )
                ]
            )
        )
        counts[documents[first]] = len(doc_items[-1])
    return lengths_to_offsets(counts), np.concatenate(doc_items)


def _merge_covered_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Merge overlapping ranges of a shard into a list of spans per document."""
    order = np.argsort(starts)
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    first, last = find_run_bounds(
        np.cumsum(starts >= np.append(0, running_max_end)[:-1])
    )
    doc_indices, span_starts = _locate_positions(starts[first], offsets)
    bounds = np.array(
        [span_starts, running_max_end[last] - offsets[doc_indices]], np.int32
    )
    spans = pa.StructArray.from_arrays(list(bounds), ["start", "end"])
    return list_array(np.searchsorted(doc_indices, np.arange(len(offsets))), spans)


def index_corpus(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build a suffix array index with one row per shard. It can be reused across benchmarks.

    Documents are never split, so a very long one can make its shard exceed `shard_bytes`.
    """

    def build_shards(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, shard_bytes):
            yield _Shard.build(batch["doc_id"], batch["text"]).to_row()

    return select_id_and_text(docs).mapInArrow(
        build_shards, "doc_ids array<long>, arrays binary"
    )


def _waves(benchmark: DataFrame, wave_bytes: int) -> list[DataFrame]:
    """Split the benchmark's (item_id, text) rows by running size into waves of `wave_bytes`."""
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    items = items.filter(col("text") != "")
    item_bytes = octet_length(concat_ws("", "item_id", "text"))
    (total_bytes,) = items.agg(F.sum(item_bytes)).first()
    if (total_bytes or 0) <= wave_bytes:
        return [items]
    bucket = pmod(
        xxhash64("item_id", "text"), get_shuffle_partitions(items.sparkSession)
    )
    with_offsets = with_running_totals(
        items.distinct(), [], bucket, items.columns, end=item_bytes
    )
    with_waves = materialize(
        with_offsets.withColumn("wave", floor((col("end") - item_bytes) / wave_bytes))
    )
    return [
        with_waves.filter(col("wave") == row.wave)
        for row in with_waves[["wave"]].distinct().collect()
    ]


def _search_shards(shards: Batches, items: Broadcast, report: Callable) -> Batches:
    for row in (row for batch in shards for row in batch.to_struct_array()):
        results = report(_Shard.from_row(row), items.value)
        yield results.append_column("shard", pa.repeat(row["shard"], results.num_rows))


def _search_in_waves(
    index: DataFrame, waves: list[DataFrame], window: int, report: Callable, schema: str
) -> Iterator[DataFrame]:
    """Apply `report` to every shard and yield one DataFrame per wave, with a `shard` column."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    shards = index.withColumn("shard", monotonically_increasing_id())
    if len(waves) > 1:
        shards = materialize(shards)
    for wave in waves:
        broadcast_items = index.sparkSession.sparkContext.broadcast(
            _Items.of(wave.toArrow(), window)
        )
        search = partial(_search_shards, items=broadcast_items, report=report)
        results = shards.mapInArrow(search, f"{schema}, shard long")
        if len(waves) > 1:
            results = materialize(results)
            broadcast_items.destroy()
        yield results


def find_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    wave_bytes: int = WAVE_BYTES,
) -> DataFrame:
    """Return doc_id, n_words, n_hit, spans and item_ids for each document in an `index_corpus`.

    `spans` covers the `n_hit` matched words, and `item_ids` lists the ids of the matching benchmark
    items (item_id, text) as sorted strings. Null and empty texts have no words, in either input.
    Each document row is evaluated independently, so null and duplicate doc_ids are preserved.
    Benchmark rows with the same item_id count as one item. Items with a null id still match but are
    not listed. An empty corpus yields no rows, and an empty benchmark yields no hits. Other columns
    are ignored.
    """
    waves = _waves(benchmark, wave_bytes)
    hits = reduce(
        DataFrame.union,
        _search_in_waves(index, waves, window, _find_shard_hits, _HIT_SCHEMA),
    )
    if len(waves) > 1:
        hits = hits.groupBy("shard", "number", "doc_id", "n_words").agg(
            merge_overlaps(sort_array(flatten(collect_list("spans")))).alias("spans"),
            array_distinct(flatten(collect_list("item_ids"))).alias("item_ids"),
        )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    item_ids = sort_array("item_ids").alias("item_ids")
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), "spans", item_ids)


def find_longest_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    wave_bytes: int = WAVE_BYTES,
) -> DataFrame:
    """Return the longest corpus match of each benchmark suffix (item_id, item_start) that has one.

    The match is `n_words` long and begins at `start` in `doc_id`. Ties are broken by smallest
    doc_id, then start. Nulls, duplicates and empty texts are handled as in `find_contamination`.
    """
    waves = _waves(benchmark, wave_bytes)
    wave_matches = _search_in_waves(
        index, waves, window, _find_longest_shard_matches, _MATCH_SCHEMA
    )
    best_match = F.min(struct(-col("n_words"), "doc_id", "start", "n_words")).alias(
        "best"
    )
    per_suffix = (
        reduce(DataFrame.union, wave_matches)
        .groupBy("item_id", "item_start")
        .agg(best_match)
    )
    return per_suffix.select(
        "item_id", "item_start", "best.n_words", "best.doc_id", "best.start"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows of `docs` whose doc_id has a benchmark match, keeping all columns."""
    hits = find_contamination(index_corpus(docs), benchmark, window).filter(
        col("n_hit") > 0
    )
    contaminated_ids = materialize(hits.select("doc_id").distinct())
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )
