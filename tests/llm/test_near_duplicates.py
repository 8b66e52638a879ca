import random
from itertools import combinations

import numpy as np

from nodeprop.llm import near_duplicates, queries
from nodeprop.llm.components import connected_components
from nodeprop.llm.frames import read_table
from nodeprop.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from nodeprop.llm.superminhash import compute_signatures
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    random_text,
    split_words,
)


def get_shingles(text):
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def smallest_reachable(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows):
    docs = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    eligible = [
        (doc_id, shingles)
        for doc_id, shingles in docs
        if shingles and doc_id is not None
    ]
    component_ids = smallest_reachable(
        (a, b)
        for (a, x), (b, y) in combinations(eligible, 2)
        if 4 * len(x & y) >= 3 * len(x | y)
    )
    expected = [
        (i, len(x), component_ids.get(i, i), component_ids.get(i, i) == i)
        for i, x in docs
    ]
    return sorted(expected, key=repr)


def make_edge_case_corpus():
    rng = random.Random(2)
    original = random_text(rng, 150)
    boilerplate = random_text(rng, 60)
    chain = random_text(rng, 500).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  Words",
        "two\nwords",
        "two words more",
        "É",
        "é",
    ]
    texts += [original] * 70 + [
        apply_random_edits(rng, original, rng.randrange(1, 7)) for _ in range(120)
    ]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randrange(5, 40))}" for _ in range(100)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 400, 10)]
    # A Jaccard similarity of 3/4 exactly meets the threshold; 2/3 falls below it.
    texts += ["a b c d e f g h", "a b c d e f g", "p q r s t u v", "p q r s t u"]
    rows = list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))
    return [*rows, rows[100], (None, original), (rows[-1][0], "two words")]


def test_groups_match_brute_force(spark, as_if_large):
    rows = make_edge_case_corpus()
    actual = group_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(tile_documents=16)
    )
    assert collect_sorted_rows(actual) == brute_force_near_duplicates(rows)


def test_links_similar_members_that_differ_from_pivot(spark):
    starts = {1: 0, 2: 10, 3: 50, 4: 55, 5: 900}
    shingle_sets = {
        doc_id: list(range(start, start + 100)) for doc_id, start in starts.items()
    }
    edges = near_duplicates._find_member_links(
        spark.createDataFrame(
            [(0, doc_id) for doc_id in shingle_sets], "pivot long, doc_id long"
        ),
        spark.createDataFrame(
            shingle_sets.items(), "doc_id long, shingles array<long>"
        ),
        spark.createDataFrame([], "node long, component long"),
        SimilarityConfig(tile_documents=2),
    )
    assert set(collect_sorted_rows(edges)) == {(2, 1), (4, 3)}


def test_merges_pivots_only_when_it_reduces_comparisons(spark, as_if_large):
    rng = random.Random(6)
    high_overlap = [
        (pivot, i) for pivot in range(10) for i in rng.sample(range(100, 200), 70)
    ]
    low_overlap = [(20, i) for i in range(300, 340)] + [
        (21, i) for i in range(339, 380)
    ]
    rows = [(pivot, doc_id, doc_id) for pivot, doc_id in high_overlap + low_overlap]
    entries = spark.createDataFrame(rows, "pivot long, doc_id long, component long")
    merged = near_duplicates._merge_overlapping_pivots(
        entries, tile_documents=16
    ).select("pivot", "doc_id")
    deduplicated = {(9, doc_id) for _, doc_id in high_overlap}
    assert sorted(collect_sorted_rows(merged)) == sorted([*deduplicated, *low_overlap])


def test_template_variant_groups_match_brute_force(spark):
    rng = random.Random(7)
    template = random_text(rng, 150)
    rows = [
        (doc_id, apply_random_edits(rng, template, rng.randrange(4, 9)))
        for doc_id in range(400)
    ]
    actual = group_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(tile_documents=64)
    )
    assert collect_sorted_rows(actual) == brute_force_near_duplicates(rows)


def test_query_matches_brute_force(spark, small_dir):
    rows = collect_sorted_rows(
        read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    assert collect_sorted_rows(
        queries.near_dedup(spark, small_dir)
    ) == brute_force_near_duplicates(rows)


def test_empty_table(spark):
    empty_df = create_documents_df(spark, [])
    deduplicated_df = drop_near_duplicates(empty_df)
    assert (deduplicated_df.columns, deduplicated_df.count()) == (empty_df.columns, 0)


def test_connected_components_across_multiple_tasks(spark):
    nodes = random.Random(3).sample(range(10**9), 330)
    edges = [
        *zip(nodes[:200], nodes[1:201]),
        *((nodes[-1], leaf) for leaf in nodes[210:]),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long"), task_links=40
    )
    assert dict(collect_sorted_rows(actual)) == smallest_reachable(edges)


def test_signatures_are_unbiased_with_less_variance_than_minhash():
    n_pairs, n_slots = 3000, 128
    elements = np.random.default_rng(4).integers(2**62, size=(n_pairs, 40))
    offsets = 30 * np.arange(n_pairs + 1)
    a, b = (
        compute_signatures(elements[:, i : i + 30].ravel(), offsets, n_slots, 0)
        for i in (0, 10)
    )
    estimates = (a == b).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005
    assert estimates.var() < 0.7 * 0.25 / n_slots


def test_early_stopping_preserves_signature():
    elements = np.random.default_rng(5).integers(2**62, size=300)
    singleton_signatures = compute_signatures(elements, np.arange(301), 64, 0)
    assert (np.sort(singleton_signatures >> 32, axis=1) == np.arange(64)).all()
    assert (
        compute_signatures(elements, np.array([0, 300]), 64, 0)[0]
        == singleton_signatures.min(axis=0)
    ).all()
