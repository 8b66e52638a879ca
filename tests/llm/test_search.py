import logging
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from nodeprop.functions.matrices import matrix_to_list_array
from nodeprop.llm import cells, queries, queries_sql
from nodeprop.llm.approximate_search import (
    VantagePointForest,
    _TreeSearch,
    nearest_neighbors,
)
from nodeprop.llm.cells import RoutingStats
from nodeprop.llm.exact_search import exact_top_k
from nodeprop.llm.frames import read_table
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import assert_matches_sql, create_documents_df

SCHEMA = "vec_id long, embedding array<float>"


def make_edge_case_vectors():
    rng = np.random.default_rng(13)
    clustered = rng.normal(size=(6, 4))[rng.integers(6, size=400)] + 0.2 * rng.normal(
        size=(400, 4)
    )
    vectors = (clustered * rng.uniform(0.5, 1.5, (400, 1))).astype(np.float32).tolist()
    vectors += [vectors[0]] * 200 + [
        None,
        [],
        [0.0] * 4,
        [1.0],
        [2.0**20, 3.0, 0.0, 1.0],
    ] * 5
    vectors += [
        [1.0, invalid, 1.0, 1.0] for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    rows = list(zip((rng.permutation(len(vectors)) - 100).tolist(), vectors))
    return [*rows, rows[1], (None, vectors[2])]


def brute_force_top_k(rows, query_step, k, transform):
    non_null_rows = [(i, v) for i, v in rows if None not in (i, v) and None not in v]
    finite_rows = [(i, v) for i, v in non_null_rows if all(map(math.isfinite, v))]
    valid_rows = [(i, transform(v)) for i, v in finite_rows if transform(v) is not None]
    for query_id, query in sorted(
        {i: v for i, v in valid_rows if i % query_step == 0}.items()
    ):
        scored = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in valid_rows
            if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -score


def quantized(vector):
    return [math.floor(256 * value) for value in vector]


def unless_zero(vector):
    return vector if any(vector) else None


def test_exact_join_matches_brute_force(spark, as_if_large):
    rows = make_edge_case_vectors()
    vectors_df = create_documents_df(spark, rows, SCHEMA)
    result_df = exact_top_k(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, 5, block_rows=40
    )
    assert sorted(collect_sorted_rows(result_df)) == list(
        brute_force_top_k(rows, 2, 5, quantized)
    )


@pytest.mark.parametrize(
    "long_vectors",
    [
        pytest.param(
            [[1e7, 0.0, 0.0, 0.0], [1e7, 3.0, 0.0, 0.0]], id="every score fits"
        ),
        pytest.param(
            [[1e9, 0.0, 0.0, 0.0], [-1e9, 3.0, 0.0, 0.0]], id="only losers overflow"
        ),
        pytest.param(
            [[9.0, 1.0, 2.0**99, 2.0**99], [9.0, 1.0, 2.0**99, -(2.0**99)]], id="cancel"
        ),
    ],
)
def test_exact_join_handles_large_norm_vectors(spark, long_vectors):
    short_vectors = (
        np.random.default_rng(16).normal(size=(30, 2)).astype(np.float32).tolist()
    )
    rows = list(enumerate(short_vectors + long_vectors))
    vectors_df = create_documents_df(spark, rows, SCHEMA)
    result_df = exact_top_k(vectors_df, vectors_df, 3, block_rows=8)
    assert sorted(collect_sorted_rows(result_df)) == list(
        brute_force_top_k(rows, 1, 3, quantized)
    )


@pytest.mark.parametrize("other", [1e9, -1e9])
def test_exact_join_fails_if_a_returned_score_overflows(spark, other):
    vectors_df = create_documents_df(spark, [(1, [1e9]), (2, [other])], SCHEMA)
    with pytest.raises(PySparkException, match="overflows a long"):
        exact_top_k(vectors_df, vectors_df, 1).drop("score").collect()


def test_tree_search_is_exact_at_factor_one(spark):
    rows = make_edge_case_vectors()
    vectors_df = create_documents_df(spark, rows, SCHEMA)
    queries_df = vectors_df.filter("vec_id % 2 = 0")
    result_df = nearest_neighbors(
        queries_df, vectors_df, 20, factor=1, shard_rows=100, leaf_rows=4
    )
    expected = brute_force_top_k(rows, 2, 20, unless_zero)
    assert sorted(collect_sorted_rows(result_df)) == [
        (*key, pytest.approx(score)) for *key, score in expected
    ]


@pytest.mark.parametrize("search", [exact_top_k, nearest_neighbors])
def test_fewer_candidates_than_k(spark, search):
    two_row_df = create_documents_df(spark, [(1, [1.0]), (2, [-1.0])], SCHEMA)
    empty_df = create_documents_df(spark, [], SCHEMA)
    assert collect_sorted_rows(search(two_row_df, two_row_df, 5).drop("score")) == [
        (1, 1, 2),
        (2, 1, 1),
    ]
    assert (
        search(two_row_df, empty_df, 5).count()
        == search(empty_df, two_row_df, 5).count()
        == 0
    )


def test_exact_query_matches_brute_force_and_sql(spark, small_dir):
    rows = collect_sorted_rows(read_table(spark, small_dir, "embeddings"))
    result_df = queries.exact_neighbors(spark, small_dir)
    assert sorted(collect_sorted_rows(result_df)) == list(
        brute_force_top_k(rows, 50, 5, quantized)
    )
    assert_matches_sql(result_df, small_dir, queries_sql.EXACT_NEIGHBORS_SQL)


def test_approximate_query_has_high_recall(spark, small_dir):
    rows = collect_sorted_rows(read_table(spark, small_dir, "embeddings"))
    expected = list(brute_force_top_k(rows, 20, 20, unless_zero))
    actual = queries.approximate_neighbors(spark, small_dir).collect()
    assert len(actual) == len(expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)

    vectors = dict(rows)
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), abs=1e-12
        )
    ranked_rows = sorted(actual, key=lambda row: (row.query_id, -row.score, row.vec_id))
    assert [row[:2] for row in ranked_rows] == [row[:2] for row in expected]


def make_skewed_vectors(kind, width, n=2000):
    rng = np.random.default_rng(15)
    norms = {
        "one long": np.append(np.ones(n - 1), 3),
        "uneven": rng.uniform(0.5, 1.5, n),
        "heavy tail": 1 + rng.pareto(1.5, n),
    }[kind]
    vectors = rng.normal(size=(n, width))
    return vectors * (norms / np.linalg.norm(vectors, axis=1))[:, None]


def recall(pairs, vectors, query_ids, k):
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    top_k_ids = np.argsort(-scores)[:, :k]
    return (
        len(set(pairs) & set(zip(np.repeat(query_ids, k), top_k_ids.ravel())))
        / top_k_ids.size
    )


@pytest.mark.parametrize("width", [4, 16, 64])
@pytest.mark.parametrize("kind", ["one long", "uneven", "heavy tail"])
def test_default_factor_has_high_recall_with_skewed_norms(spark, kind, width):
    vectors = make_skewed_vectors(kind, width)
    vectors_df = create_documents_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    result_df = nearest_neighbors(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 20
    ).select("query_id", "vec_id")
    assert (
        recall(
            collect_sorted_rows(result_df), vectors, np.arange(0, len(vectors), 20), 20
        )
        >= 0.9
    )


def test_tree_search_finds_top_k_when_all_scores_are_negative():
    vectors = np.abs(make_skewed_vectors("heavy tail", 8))
    ids = np.arange(2000)
    vectors[0] *= -1
    forest = VantagePointForest(1, 16)
    hits = forest.search(
        forest.prepare(ids, vectors), ids[:1], vectors[:1], np.full(1, -np.inf), 20
    )
    assert recall(zip(*hits[:2]), vectors, ids[:1], 20) == 1


def test_distant_cells_are_pruned():
    pivots = np.array([[1.0, 0], [-1.0, 0]])
    indices = np.arange(2)
    radii = np.full(2, 0.1)
    norms = np.full(2, 1.1)
    stats = RoutingStats(
        pivots, indices, radii, norms, first_rings=indices, n_blocks=np.ones(2, int)
    )
    assert stats.reaches(np.array([[1.0, 0]]), np.array([0.9])).tolist() == [
        [True, False]
    ]


@pytest.mark.parametrize(("search", "k"), [(exact_top_k, 5), (nearest_neighbors, 20)])
def test_clustered_queries_scan_few_blocks(spark, caplog, search, k):
    rng = np.random.default_rng(17)
    centroids = rng.normal(size=(200, 64))[rng.integers(200, size=20_000)]
    vectors = centroids + 0.1 * rng.normal(size=centroids.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(len(vectors))
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": matrix_to_list_array(vectors)})
    )
    with caplog.at_level(logging.INFO, cells.__name__):
        actual = sorted(
            collect_sorted_rows(
                search(vectors_df.filter("vec_id % 50 = 0"), vectors_df, k)
            )
        )
    (percent_scanned,) = next(
        record.args for record in caplog.records if record.name == cells.__name__
    )
    assert 0 < percent_scanned < 10

    if search is exact_top_k:
        quantized_vectors = np.floor(256 * vectors)
        scores = np.where(
            ids[::50, None] == ids,
            -np.inf,
            quantized_vectors[::50] @ quantized_vectors.T,
        )
        top_k_ids = np.argsort(-scores, kind="stable")[:, :k]
        assert [row[2] for row in actual] == top_k_ids.ravel().tolist()
    else:
        assert recall((row[::2] for row in actual), vectors, ids[::50], k) >= 0.9


def test_handles_empty_blocks_and_empty_query_lanes(spark, monkeypatch):
    monkeypatch.setattr(cells, "LANE_QUERIES", 2)
    rows = [(1, [1.0, 2.0])] * 30 + [(i, [i / 8, 1 - i / 8]) for i in range(2, 20)]
    vectors_df = create_documents_df(spark, rows, SCHEMA)
    result_df = exact_top_k(vectors_df, vectors_df, 3, block_rows=2)
    assert sorted(collect_sorted_rows(result_df)) == list(
        brute_force_top_k(rows, 1, 3, quantized)
    )


def test_larger_factors_scan_fewer_leaves(monkeypatch):
    vectors = np.random.default_rng(14).normal(size=(4000, 8))
    ids = np.arange(4000)
    tree = VantagePointForest(1, 16).prepare(ids, vectors)
    original_scan = _TreeSearch._scan
    scan_counts = {1: 0, 3: 0}

    def counting_scan(search, leaf, query_indices):
        scan_counts[search.factor] += len(query_indices)
        original_scan(search, leaf, query_indices)

    monkeypatch.setattr(_TreeSearch, "_scan", counting_scan)
    for factor in scan_counts:
        VantagePointForest(factor, 16).search(
            tree, ids[:50], vectors[:50], np.full(50, -np.inf), 5
        )
    assert 2 * scan_counts[3] < scan_counts[1] < 50 * len(tree["vantages"])
