import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from nodeprop import session
from nodeprop.llm import parcels, queries, queries_sql
from nodeprop.llm.frames import read_table
from nodeprop.llm.parcels import pack_into_buckets, find_duplicate_records
from nodeprop.llm.substrings import (
    _split_skewed_shards,
    _remove_spans_from_texts,
    _find_early_occurrences,
    _compute_minimizer_runs,
    _find_shared_runs,
    remove_repeated_passages,
)
from nodeprop.llm.suffix_automaton import SuffixAutomaton
from nodeprop.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_documents_df,
    apply_random_edits,
    random_text,
    split_words,
)


def sliding_windows(words, width):
    return [tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)]


def find_first_occurrences(rows, width):
    occurrences = sorted(
        (doc_id, pos, window)
        for doc_id, text in rows
        if doc_id is not None
        for pos, window in enumerate(sliding_windows(split_words(text), width))
    )
    return {window: (doc_id, pos) for doc_id, pos, window in reversed(occurrences)}


def brute_force_deduplicate(rows, width):
    first_occurrences = find_first_occurrences(rows, width)
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for pos, window in enumerate(sliding_windows(words, width)):
            if doc_id is not None and first_occurrences[window] < (doc_id, pos):
                removed_positions.update(range(pos, pos + width))
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words


def make_edge_case_corpus():
    rng = random.Random(1)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        apply_random_edits(rng, long_text, 70),
        "la " * 21,
        "a b " * 900,
    ]
    texts += [
        f"{random_text(rng, rng.randrange(30))} {passage}\n{random_text(rng, 25)}"
        for _ in range(90)
    ]
    texts += [" ".join(passage.split()[5 : 5 + n]) for n in (19, 20, 21)]
    texts += [random_text(rng, 700, vocabulary=2) for _ in range(6)]
    rows = list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))
    return [*rows, rows[8], rows[20], (rows[9][0], passage), (None, long_text)]


@pytest.mark.parametrize(("width", "broadcast_shards"), [(20, 2), (3, 0)])
def test_deduplication_matches_brute_force(
    spark, as_if_large, monkeypatch, width, broadcast_shards
):
    monkeypatch.setattr(parcels, "TEXT_BYTES_PER_BUCKET", 2**13)
    rows = make_edge_case_corpus()
    deduplicated = remove_repeated_passages(
        create_documents_df(spark, rows), width, 3, broadcast_shards
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in deduplicated
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_deduplicate(rows, width), key=repr
    )
    assert {(row.doc_id, row.text) for row in deduplicated if not row.n_removed} <= set(
        rows
    )
    for row in deduplicated:
        assert row.spans == row.key == row["a.b"] == "extra"
        assert all(
            a.end <= b.start for a, b in zip(row.removed_spans, row.removed_spans[1:])
        )


def test_skewed_shard_is_split_well_below_session_limit(spark):
    assignments_df = spark.range(9000).selectExpr(
        "id AS passage", "if(id < 6000, id % 2, id % 30) shard"
    )
    is_broadcast = col("shard") == 0
    hot_shards = _split_skewed_shards(
        assignments_df.groupBy("shard").count(), is_broadcast
    )
    group_sizes = (
        hot_shards.salt(assignments_df.where(~is_broadcast))
        .groupBy("shard", "_salt")
        .count()
        .toPandas()
    )
    assert (
        group_sizes["count"].sum() == 5900
        and group_sizes["count"].max() < 500
        and len(group_sizes) < 1.5 * 29
    )


def test_frequent_minimizer_is_spread_across_keys_within_batch():
    passage = random_text(random.Random(2), 200)

    def count_keys(doc_ids):
        batch = pa.record_batch({"doc_id": doc_ids, "text": [passage] * len(doc_ids)})
        packed_records = next(_compute_minimizer_runs([batch], 20, n_buckets=7))[
            "records"
        ].to_pylist()
        return Counter(np.frombuffer(b"".join(packed_records), np.int64)[::3].tolist())

    single_counts = count_keys([7])
    duplicate_counts = count_keys([1, 1, *range(2, 501)])
    assert set(single_counts.values()) == {1} and set(duplicate_counts.values()) == {
        2,
        3,
    }
    assert (
        set(single_counts) < set(duplicate_counts)
        and duplicate_counts.total() == 501 * single_counts.total()
    )


def make_single_row_blocks(keys, doc_ids):
    return [
        pack_into_buckets(*np.array([[key], [doc_id], [0]]), 1)
        for key, doc_id in zip(keys, doc_ids)
    ]


def test_finds_shared_minimizers_across_batches():
    batches = make_single_row_blocks([4, 2, -6, 3, 4, 2, 4, 5, -6], range(9))
    shared_runs = pa.Table.from_batches(_find_shared_runs(batches))
    assert set(shared_runs["doc_id"].to_pylist()) == {0, 1, 2, 4, 5, 6, 8}


def test_duplicate_keys_map_to_first_occurrence_across_batches():
    batches = make_single_row_blocks([1, 2, 2, 2, 2, 3, 4], [0, 3, 1, 4, 2, 5, 6])
    occurrences = pa.Table.from_batches(_find_early_occurrences(batches)).to_pylist()
    pairs = {(row["place"]["doc_id"], row["origin"]["doc_id"]) for row in occurrences}
    assert pairs == {(1, 1), (2, 1), (3, 1), (4, 1)}


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-4, 4), max_size=12),
    st.permutations(range(12)),
    st.integers(1, 12),
)
def test_duplicates_map_to_earlier_occurrence_for_any_chunk_size(
    keys, doc_ids, chunk_size
):
    key_by_doc = dict(zip(doc_ids, keys))
    results = find_duplicate_records(make_single_row_blocks(keys, doc_ids), chunk_size)
    pairs = {
        pair
        for duplicates, origins in results
        for pair in zip(duplicates[:, 1], origins[:, 1])
    }
    assert all(
        key_by_doc[doc_id] == key_by_doc[origin_id] for doc_id, origin_id in pairs
    )
    assert {doc_id for doc_id, _ in pairs} == {
        d for d in key_by_doc if keys.count(key_by_doc[d]) > 1
    }
    duplicate_ids = {
        d
        for d in key_by_doc
        for other in key_by_doc
        if other < d and key_by_doc[other] == key_by_doc[d]
    }
    assert {
        doc_id for doc_id, origin_id in pairs if origin_id < doc_id
    } == duplicate_ids


whitespace_text = st.none() | st.text("ab\u00e9\u00a0\x1c \t\n\x0b\r", max_size=20)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.tuples(whitespace_text, st.sets(st.integers(0, 6))), min_size=1, max_size=5
    )
)
def test_remaining_words_keep_trailing_whitespace(cases):
    spans, expected = [], []
    for text, removed_positions in cases:
        words = re.findall(r"\S+\s*", text or "", re.ASCII)
        spans.append(
            [(pos, pos + 1) for pos in range(len(words)) if pos in removed_positions]
        )
        remaining_text = "".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        expected.append(
            {"text": remaining_text if spans[-1] else text, "n_words": len(words)}
        )
    texts = pa.array([text for text, _ in cases], pa.string())
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    assert (
        _remove_spans_from_texts(texts, pa.array(spans, spans_type)).to_pylist()
        == expected
    )


def test_empty_table(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).count() == 0


def test_query_matches_sql_and_brute_force(spark, medium_dir):
    # Disable partition coalescing so duplicates occur both across and within batches.
    with session.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = queries.substring_dedup(spark, medium_dir)
    assert_matches_sql(result_df, medium_dir, queries_sql.SUBSTRING_DEDUP_SQL)

    rows = read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    assert sorted(result_df.collect()) == sorted(
        (*counts, sha256(" ".join(remaining_words).encode()).hexdigest())
        for *counts, remaining_words in brute_force_deduplicate(rows, 20)
    )


short_text = st.lists(st.sampled_from("abc"), max_size=25).map(" ".join)
short_text_lists = st.lists(short_text, min_size=1, max_size=4)


@settings(deadline=None, database=None)
@given(short_text_lists, short_text_lists, st.integers(1, 5))
def test_automaton_finds_first_occurrences(reference, texts, width):
    ids = np.arange(len(reference))
    automaton = SuffixAutomaton.build(Words.of(pa.array(reference)), ids, 0 * ids)
    _, doc_ids, starts = automaton.first_occurrences(Words.of(pa.array(texts)), width)
    first_occurrences = find_first_occurrences(enumerate(reference), width)
    expected = [
        first_occurrences[w]
        for text in texts
        for w in sliding_windows(text.split(), width)
        if w in first_occurrences
    ]
    assert list(zip(doc_ids, starts)) == expected
