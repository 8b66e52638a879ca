"""Exact top-k search by integer inner product, implemented as a Voronoi kNN join."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, raise_error, transform, when

from nodeprop.llm.cells import CellIndex, Hits, all_finite

# Limits on the product of two norms, below which the inner product is exact as a long or a double.
_MAX_EXACT_LONG = 2.0**62
_MAX_EXACT_DOUBLE = 2.0**52
# Far above the float32 maximum. Larger components could overflow a double in squared distances.
_MAX_COMPONENT = 2.0**480
_QUERIES_PER_BATCH = 256
_NO_SCORE = np.iinfo(np.int64).min
_SCORE_LIMIT = np.iinfo(np.int64).max


class BruteForceSearch:
    """Scores each query against every row of a block."""

    score_type = "long"

    def prepare(self, ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
        min_dtype = np.min_scalar_type(-int(np.abs(vectors).max(initial=0)) - 1)
        fits_in_long = np.issubdtype(min_dtype, np.integer)
        return {
            "ids": ids,
            "vectors": vectors.astype(min_dtype) if fits_in_long else vectors,
        }

    def search(
        self,
        block: dict,
        query_ids: np.ndarray,
        queries: np.ndarray,
        floors: np.ndarray,
        k: int,
    ) -> Hits:
        ids = block["ids"]
        vectors = block["vectors"].astype(np.float64)
        hits = []
        for chunk in np.array_split(
            np.arange(len(queries)), len(queries) // _QUERIES_PER_BATCH + 1
        ):
            scores = _inner_products(queries[chunk], vectors)
            eligible = (scores >= floors[chunk, None]) & (ids != query_ids[chunk, None])
            in_top_k = _top_k_mask(np.where(eligible, scores, _NO_SCORE), k)
            rows, columns = np.nonzero(eligible & in_top_k)
            hits.append((chunk[rows], ids[columns], scores[rows, columns]))
        return tuple(map(np.concatenate, zip(*hits)))


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer-valued vectors, saturating on long overflow."""
    query_norms, vector_norms = (
        np.linalg.norm(matrix, axis=1) for matrix in (queries, vectors)
    )
    if query_norms.max(initial=0) * vector_norms.max(initial=0) < _MAX_EXACT_DOUBLE:
        return (queries @ vectors.T).astype(np.int64)

    def clip_to_long(matrix: np.ndarray) -> np.ndarray:
        # Clipping is safe: either the other vector is zero, or the product is recomputed below.
        return matrix.clip(-_MAX_EXACT_LONG, _MAX_EXACT_LONG).astype(np.int64)

    scores = clip_to_long(queries) @ clip_to_long(vectors).T
    to_python_int = np.frompyfunc(int, 1, 1)
    could_overflow = np.outer(query_norms, vector_norms) >= _MAX_EXACT_LONG
    for row in np.flatnonzero(could_overflow.any(axis=1)):
        exact_scores = to_python_int(vectors[could_overflow[row]]) @ to_python_int(
            queries[row]
        )
        scores[row, could_overflow[row]] = exact_scores.clip(
            -_SCORE_LIMIT, _SCORE_LIMIT
        )
    return scores


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the k highest scores in each row, breaking ties by lowest column index."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, bool)
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > kth_score
    tied = scores == kth_score
    return above | (
        tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
    )


def _quantize_embeddings(df: DataFrame, scale: float) -> DataFrame:
    def quantize(component):
        # Skip floor for large doubles: they are already integral and might not fit its long result.
        scaled = component.cast("double") * scale
        return (
            when(F.abs(scaled) < _MAX_EXACT_DOUBLE, floor(scaled).cast("double"))
            .when(F.abs(scaled) < _MAX_COMPONENT, scaled)
            .otherwise(
                raise_error("a scaled component is too large to measure distances")
            )
        )

    valid_df = df.filter(col("vec_id").isNotNull() & all_finite(col("embedding")))
    return valid_df.select(
        col("vec_id").cast("long").alias("id"),
        transform("embedding", quantize).alias("vector"),
    )


def exact_top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    scale: float = 256.0,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's k highest-scoring rows of `data`: query_id, rank, vec_id and score.

    Both inputs need vec_id and embedding; other columns are ignored. Each component x is quantized
    to floor(scale * x), and the score is the integer inner product. Ties are broken by smallest
    vec_id. Rows with the query's own id are excluded. If there are fewer than k candidates, all are
    returned.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate rows in `data` count separately. Queries are deduplicated by
    id, keeping the lexicographically smallest vector. `block_rows` limits memory use per task and
    does not affect the result. If either input is empty, the result is empty.

    Vectors are never dropped because of their norm. The job fails if a returned score would reach
    2^63 - 1 in magnitude, the limit of a long, or if a scaled component reaches 2^480.
    """
    index = CellIndex(_quantize_embeddings(data, scale), BruteForceSearch(), block_rows)
    top_hits = index.top_k(_quantize_embeddings(queries, scale), k)
    # Spark may merge this filter with the rank filter, so check the rank again: an overflow outside
    # the top k must not fail the job.
    has_overflow = (col("rank") <= k) & (F.abs("score") == _SCORE_LIMIT)
    overflow_error = raise_error("a score overflows a long; use a smaller scale")
    return top_hits.filter(when(has_overflow, overflow_error).otherwise(True))
