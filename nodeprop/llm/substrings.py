"""Deduplicate repeated passages using suffix automata built over reference shards.

Matching every document against every shard's automaton would be quadratic, so fingerprints are
first used to select the reference text and route each passage to the relevant shards:

1. Identical windows have the same minimizer. Runs of windows whose minimizer occurs more than once
   become candidate *passages*; the rest of the corpus cannot contain duplicates.
2. Every duplicate window is traced to an earlier passage that contains it. Those passages form the
   *reference*, which is partitioned into shards.
3. Passages are matched against the automata of their shards. A window is a duplicate if its
   matching statistic reaches the threshold and the automaton has an earlier occurrence. Automata
   compare the actual words, so a hash collision never causes a removal.
"""

import logging
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    flatten,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from nodeprop.llm.arrays import (
    Batches,
    binary_array,
    list_array,
    lengths_to_offsets,
    concatenate_ranges,
    find_run_bounds,
    get_string_buffers,
    rebatch_by_size,
    unpack_arrays,
)
from nodeprop.llm.frames import (
    select_id_and_text,
    materialize,
    unwrap_row,
    filter_duplicate_keys,
    wrap_row,
)
from nodeprop.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    estimate_bucket_count,
    pack_into_buckets,
    find_duplicate_records,
)
from nodeprop.llm.spans import merge_overlaps
from nodeprop.llm.suffix_automaton import SuffixAutomaton
from nodeprop.llm.words import Words, hash_ngrams, find_word_starts
from nodeprop.operators.skew import HotKeys

logger = logging.getLogger(__name__)

WINDOWS_PER_PASSAGE = 512
MAX_BROADCAST_SHARD_BYTES = 8 * 2**20

# `version` is a hash of the text; it distinguishes rows that share a doc_id.
_SPAN_SCHEMA = "doc_id long, version long, start int, end int"
_LOCATION_TYPE = "struct<doc_id: long, start: int>"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 20,
    passages_per_shard: int = 256,
    max_broadcast_shards: int = 16,
) -> DataFrame:
    """Remove every word in a window of `min_words` words that also occurs earlier in the corpus.

    Earlier means a smaller doc_id, or the same doc_id and a smaller start. Windows are compared on
    the original input, before any removal. Returns every row of `docs` with `text` deduplicated
    (remaining words keep their trailing whitespace), plus n_words, n_removed and removed_spans, the
    merged spans as word offsets. These overwrite input columns of the same names.

    Each shard has about `passages_per_shard` passages. The automata of the `max_broadcast_shards`
    most probed shards are broadcast, provided each fits in MAX_BROADCAST_SHARD_BYTES. The other
    shards are cogrouped with their probe passages, and the automaton is built once per salted split
    of a skewed shard. Neither setting affects the result.

    Null, empty and short texts, and rows with a null doc_id, are returned unchanged. Rows that
    share a doc_id count as one document, so duplicate rows get the same result. Texts are read in
    full regardless of length and matched in passages of bounded size. Empty input produces no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = select_id_and_text(docs).where(col("doc_id").isNotNull())
    passages = materialize(_find_candidate_passages(texts, min_words))
    reference, assignments = _assign_shards(passages, min_words, passages_per_shard)
    spans = _find_repeated_spans(
        passages, reference, assignments, min_words, max_broadcast_shards
    )

    sorted_spans = sort_array(collect_set(struct("start", "end")))
    spans_by_text = spans.groupBy("doc_id", "version").agg(sorted_spans.alias("spans"))
    merged_spans = materialize(
        spans_by_text.withColumn("spans", merge_overlaps(col("spans")))
    )
    rows = wrap_row(docs, doc_id=col("doc_id"), version=xxhash64("text"))
    removed = coalesce("spans", array())
    deduplicated = arrow_udf(_remove_spans_from_texts, "text string, n_words long")(
        "row.text", removed
    )
    n_removed = aggregate(
        removed, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return unwrap_row(
        rows.join(merged_spans.hint("shuffle_hash"), ["doc_id", "version"], "left"),
        text=deduplicated["text"],
        n_words=deduplicated["n_words"],
        n_removed=n_removed.cast("long"),
        removed_spans=removed,
    )


def _remove_spans_from_block(batch: pa.RecordBatch) -> pa.StructArray:
    """Return each text with its disjoint word `spans` removed, and its original word count."""
    data, text_offsets = get_string_buffers(batch["text"].fill_null(""))
    # Append the end of the buffer as a sentinel word start.
    word_starts = np.append(find_word_starts(data, text_offsets), len(data))
    first_word = np.searchsorted(word_starts, text_offsets)
    row = pc.list_parent_indices(batch["spans"]).to_numpy()
    spans = batch["spans"].flatten()
    word_ranges = (
        np.column_stack([spans.field("start"), spans.field("end")])
        + first_word[row, None]
    )
    cuts = np.minimum(word_starts[word_ranges], text_offsets[row + 1, None]).ravel()
    # Modified texts also have their leading whitespace stripped.
    modified_rows = np.unique(row)
    cuts = np.sort(
        np.concatenate(
            [cuts, text_offsets[modified_rows], word_starts[first_word[modified_rows]]]
        )
    )

    edges = np.concatenate([[0], cuts, [len(data)]])
    sizes = np.diff(edges)
    is_kept = np.arange(len(sizes)) % 2 == 0
    segment = np.searchsorted(cuts, text_offsets, side="right")
    offsets = (
        lengths_to_offsets(sizes * is_kept)[segment]
        + (text_offsets - edges[segment]) * is_kept[segment]
    )
    cleaned_texts = binary_array(offsets, data[np.repeat(is_kept, sizes)]).view(
        pa.string()
    )
    cleaned_texts = pc.if_else(batch["text"].is_valid(), cleaned_texts, None)
    return pa.StructArray.from_arrays(
        [cleaned_texts, np.diff(first_word)], ["text", "n_words"]
    )


def _remove_spans_from_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = pa.record_batch({"text": texts, "spans": spans})
    return pa.concat_arrays(
        [_remove_spans_from_block(batch) for batch in rebatch_by_size([rows])]
    )


def _place() -> Column:
    return struct("doc_id", "start")


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `width` values."""
    argmin = np.arange(len(values), dtype=np.int32)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        argmin = np.where(values[step:] < values[:-step], argmin[step:], argmin[:-step])
        values = np.minimum(values[step:], values[:-step])
        covered += step
    return argmin


def _split_duplicate_keys(keys: np.ndarray) -> np.ndarray:
    """Salt duplicate keys into groups of two or three; the first group keeps the original key."""
    duplicate_idx = np.flatnonzero(pd.Series(keys).duplicated(keep=False))
    duplicate_idx = duplicate_idx[np.argsort(keys[duplicate_idx], kind="stable")]
    first, last = find_run_bounds(keys[duplicate_idx])
    sizes = last - first + 1
    salted_keys = keys.copy()
    salted_keys[duplicate_idx] += (
        np.minimum(concatenate_ranges(0 * sizes, sizes), np.repeat(sizes - 2, sizes))
        // 2
    )
    return salted_keys


def _compute_minimizer_runs(batches: Batches, width: int, n_buckets: int) -> Batches:
    """Emit one record per run of windows that share a minimizer (half-width n-gram) occurrence.

    A record's position is the first window's start times `width`, plus the number of additional
    windows. One match is enough to mark a run as shared, so a batch emits each key at most three
    times.
    """
    ngram_size = (width + 1) // 2
    for batch in rebatch_by_size(batches):
        words = Words.of(batch["text"])
        ngram_hashes = hash_ngrams(words.hashes(), ngram_size)
        row, window = words.windows(width)
        minimizer_idx = _sliding_argmin(ngram_hashes, width - ngram_size + 1)[window]
        first, last = find_run_bounds(minimizer_idx)
        doc_id = batch["doc_id"].to_numpy()[row[first]]
        keys = ngram_hashes[minimizer_idx[first]]
        run = (window[first] - words.offsets[row[first]]) * width + (last - first)
        yield pack_into_buckets(_split_duplicate_keys(keys), doc_id, run, n_buckets)


def _find_shared_runs(bucket: Batches) -> Batches:
    """Group a bucket's runs that have a duplicate minimizer by document. Runs may be emitted twice."""
    for duplicates, _ in find_duplicate_records(bucket):
        _, doc_id, run = duplicates[np.argsort(duplicates[:, 1])].T.copy()
        first, _ = find_run_bounds(doc_id)
        runs = list_array(np.append(first, len(run)), run)
        yield pa.record_batch({"doc_id": doc_id[first], "runs": runs})


def _extract_passages(batches: Batches, width: int) -> Batches:
    """Extract the text of the given window runs, merging adjacent runs up to WINDOWS_PER_PASSAGE."""
    for batch in rebatch_by_size(batches):
        words = Words.of(batch["text"])
        runs = batch["runs"].flatten()
        row = pc.list_parent_indices(batch["runs"]).to_numpy()
        starts, n_extra_windows = np.divmod(runs.to_numpy(), width)
        max_windows = np.maximum(words.counts[row] - width + 1 - starts, 0)
        n_windows = np.minimum(n_extra_windows + 1, max_windows)
        is_candidate = np.zeros(len(words.values), bool)
        is_candidate[concatenate_ranges(words.offsets[row] + starts, n_windows)] = True
        window = np.flatnonzero(is_candidate)

        row = np.searchsorted(words.offsets, window, side="right") - 1
        position = window - words.offsets[row]
        first, last = find_run_bounds(
            row, window - np.arange(len(window)), position // WINDOWS_PER_PASSAGE
        )
        sizes = last - first + width
        word_lists = list_array(
            lengths_to_offsets(sizes),
            words.values.take(concatenate_ranges(window[first], sizes)),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row[first]),
                "version": batch["version"].take(row[first]),
                "start": position[first].astype(np.int32),
                "text": pc.binary_join(word_lists, b" ").view(pa.string()),
            }
        )


def _find_candidate_passages(texts: DataFrame, width: int) -> DataFrame:
    """Return passages that cover every window with a duplicate elsewhere.

    `passage` is a hash of the location (doc_id, start), and `key` is a hash of the text.
    """
    find_runs = partial(
        _compute_minimizer_runs, width=width, n_buckets=estimate_bucket_count(texts)
    )
    buckets = texts.mapInArrow(find_runs, PACKED_RECORDS_SCHEMA).groupBy("bucket")
    shared_runs = buckets.applyInArrow(
        _find_shared_runs, "doc_id long, runs array<long>"
    )
    runs_by_doc = materialize(
        shared_runs.groupBy("doc_id").agg(flatten(collect_list("runs")).alias("runs"))
    )
    texts_with_runs = texts.join(runs_by_doc.hint("shuffle_hash"), "doc_id")
    passages = texts_with_runs.withColumn("version", xxhash64("text")).mapInArrow(
        partial(_extract_passages, width=width),
        "doc_id long, version long, start int, text string",
    )
    return passages.withColumns(
        {"passage": xxhash64(_place()), "key": xxhash64("text")}
    )


def _compute_window_keys(batches: Batches, width: int, n_buckets: int) -> Batches:
    """Emit join keys that link each passage to an earlier occurrence of each duplicate window.

    A window's key is its hash. If an earlier occurrence is in the same batch, both passages use the
    earlier passage's `key` instead, so a frequent window is not shuffled once per document.
    """
    for batch in rebatch_by_size(batches):
        batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        words = Words.of(batch["text"])
        doc_id = batch["doc_id"].to_numpy()
        row, window = words.windows(width)
        hashes = hash_ngrams(words.hashes(), width)[window]
        is_duplicate = pd.Series(hashes).duplicated().to_numpy()
        first_row = row[~is_duplicate][pd.factorize(hashes)[0]]
        has_local_match = is_duplicate & (
            (first_row == row) | (doc_id[first_row] < doc_id[row])
        )
        pairs = np.unique(
            row[has_local_match] * batch.num_rows + first_row[has_local_match]
        )
        duplicate_rows, origin_rows = np.divmod(pairs, batch.num_rows)
        origin_keys = batch["key"].to_numpy()[origin_rows]
        rows = np.concatenate([row[~has_local_match], duplicate_rows, origin_rows])
        keys = np.concatenate([hashes[~has_local_match], origin_keys, origin_keys])
        yield pack_into_buckets(
            keys, doc_id[rows], batch["start"].to_numpy()[rows], n_buckets
        )


def _find_early_occurrences(bucket: Batches) -> Batches:
    """Yield a bucket's locations that have a duplicate key, each with an early occurrence as `origin`."""

    def to_locations(records: np.ndarray) -> pa.StructArray:
        fields = [records[:, 1].copy(), records[:, 2].astype(np.int32)]
        return pa.StructArray.from_arrays(fields, ["doc_id", "start"])

    for duplicates, origins in find_duplicate_records(bucket):
        yield pa.record_batch(
            {"place": to_locations(duplicates), "origin": to_locations(origins)}
        )


def _assign_shards(
    passages: DataFrame, width: int, passages_per_shard: int
) -> tuple[DataFrame, DataFrame]:
    """Return the reference passages with their shard, and the (passage, shard) pairs to probe.

    A passage is routed to an earlier occurrence of each key it shares. Its full text is one such
    key, which links an exact duplicate to its original, so only originals also need window keys.
    """
    exact_duplicates = filter_duplicate_keys(
        passages.drop("text"), origin=xxhash64(F.min(_place()))
    )
    originals = passages.groupBy("key", "text").agg(F.min(_place()).alias("first"))
    find_keys = partial(
        _compute_window_keys, width=width, n_buckets=estimate_bucket_count(passages)
    )
    windows = originals.select("first.*", "text", "key").mapInArrow(
        find_keys, PACKED_RECORDS_SCHEMA
    )
    buckets = windows.groupBy("bucket")
    overlaps = buckets.applyInArrow(
        _find_early_occurrences, f"place {_LOCATION_TYPE}, origin {_LOCATION_TYPE}"
    )
    hashed_overlaps = overlaps.select(xxhash64("place"), xxhash64("origin"))
    routes = materialize(
        exact_duplicates.select("passage", "origin").union(hashed_overlaps).distinct()
    )

    origins = routes.select("origin").distinct()
    shard = pmod("origin", lit(origins.count() // passages_per_shard + 1)).alias(
        "shard"
    )
    reference = passages.join(
        origins.select(col("origin").alias("passage"), shard), "passage"
    )
    return materialize(reference), routes.select("passage", shard).distinct()


def _build_automaton(reference: pa.Table) -> SuffixAutomaton:
    ordered = reference.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    words = Words.of(ordered["text"].combine_chunks())
    return SuffixAutomaton.build(
        words, ordered["doc_id"].to_numpy(), ordered["start"].to_numpy()
    )


def _match_passages(
    automaton: SuffixAutomaton, passages: pa.RecordBatch, width: int
) -> pa.RecordBatch:
    """Return the runs of windows in `passages` that have an earlier occurrence in the automaton."""
    words = Words.of(passages["text"])
    window, first_doc, first_start = automaton.first_occurrences(words, width)
    row = np.searchsorted(words.offsets, window, side="right") - 1
    doc_id = passages["doc_id"].to_numpy()[row]
    start = (passages["start"].to_numpy()[row] + window - words.offsets[row]).astype(
        np.int32
    )
    is_duplicate = (first_doc < doc_id) | (
        (first_doc == doc_id) & (first_start < start)
    )
    row = row[is_duplicate]
    start = start[is_duplicate]
    first, last = find_run_bounds(row, start - np.arange(len(start)))
    return pa.record_batch(
        {
            "doc_id": passages["doc_id"].take(row[first]),
            "version": passages["version"].take(row[first]),
            "start": start[first],
            "end": start[last] + width,
        }
    )


def _build_hot_shard_automata(
    reference: DataFrame, probe_counts: DataFrame, n_shards: int
) -> dict[int, dict]:
    """Return automaton arrays by shard for the `n_shards` hottest shards, skipping oversized ones."""

    def build_serialized_automaton(shard: pa.Table) -> pa.Table:
        serialized = _build_automaton(shard).to_bytes()
        return pa.table({"shard": shard["shard"][:1], "automaton": [serialized]})

    hot_shard_ids = [
        row.shard for row in probe_counts.orderBy(desc("count"), "shard").take(n_shards)
    ]
    shards = reference.where(col("shard").isin(hot_shard_ids)).groupBy("shard")
    automata = shards.applyInArrow(
        build_serialized_automaton, "shard long, automaton binary"
    )
    broadcastable = automata.where(length("automaton") <= MAX_BROADCAST_SHARD_BYTES)
    return {row.shard: unpack_arrays(row.automaton) for row in broadcastable.collect()}


def _split_skewed_shards(probe_counts: DataFrame, is_broadcast: Column) -> HotKeys:
    """Salt the non-broadcast shards into splits of at most twice their mean probe count.

    Each split rebuilds its automaton, so this increases the number of builds by at most 50%.
    """
    shuffled_count = when(~is_broadcast, col("count"))
    mean, n_shuffled, n_probes = probe_counts.agg(
        ceil(avg(shuffled_count)), F.sum(shuffled_count), F.sum("count")
    ).first()
    logger.info("%d of %d visits travel to their shard", n_shuffled or 0, n_probes or 0)
    return HotKeys(
        probe_counts.where(~is_broadcast),
        ["shard"],
        counted=True,
        piece_rows=2 * (mean or 1),
    )


def _find_repeated_spans(
    passages: DataFrame,
    reference: DataFrame,
    assignments: DataFrame,
    width: int,
    max_broadcast_shards: int,
) -> DataFrame:
    probe_counts = materialize(assignments.groupBy("shard").count())
    automata = _build_hot_shard_automata(reference, probe_counts, max_broadcast_shards)
    broadcast_automata = passages.sparkSession.sparkContext.broadcast(automata)
    is_broadcast = col("shard").isin(list(automata))

    def match_broadcast_shards(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            for shard in pc.unique(batch["shard"]).to_pylist():
                automaton = SuffixAutomaton(**broadcast_automata.value[shard])
                yield _match_passages(
                    automaton, batch.filter(pc.equal(batch["shard"], shard)), width
                )

    def build_and_match(shard: pa.Table, shard_probes: pa.Table) -> pa.Table:
        automaton = _build_automaton(shard)
        matches = [
            _match_passages(automaton, batch, width)
            for batch in rebatch_by_size(shard_probes.to_batches())
        ]
        return pa.Table.from_batches(matches) if matches else pa.table({})

    probes = passages.join(assignments, "passage")
    hot_keys = _split_skewed_shards(probe_counts, is_broadcast)
    shards = hot_keys.copy_to_pieces(reference.where(~is_broadcast)).groupBy(
        "shard", "_salt"
    )
    salted_probes = hot_keys.salt(probes.where(~is_broadcast)).groupBy("shard", "_salt")
    broadcast_matches = probes.where(is_broadcast).mapInArrow(
        match_broadcast_shards, _SPAN_SCHEMA
    )
    return broadcast_matches.unionByName(
        shards.cogroup(salted_probes).applyInArrow(build_and_match, _SPAN_SCHEMA)
    )
