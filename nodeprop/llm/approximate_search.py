"""Maximum inner product search with one vantage-point tree (Yianilos, 1993) per shard.

Inner products do not satisfy the triangle inequality, but distances between unit vectors do. Each
tree therefore splits its shard into bands of similar norm, and then splits each band by direction.
A subtree's norm bounds convert a query's score threshold into a search radius around its direction.
Shards are blocks of Voronoi cells, so a query prunes the shards that cannot contain a result, and
searches the rest with an initial score threshold.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists

from nodeprop.llm.cells import CellIndex, Hits, all_finite

# Distances are derived from inner products, which loses half of a double's precision near zero.
_ROUNDING_TOLERANCE = 1e-6
# Maximum ratio between the largest and smallest vector norm within a band.
_BAND_RATIO = 1.25


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.maximum(np.linalg.norm(vectors, axis=1), np.finfo(float).tiny)
    return norms, vectors / norms[:, None]


def _unit_sphere_distances(points: np.ndarray, vantage_point: np.ndarray) -> np.ndarray:
    """Return each point's Euclidean distance to `vantage_point`. All must be unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * np.einsum("pd,d->p", points, vantage_point), 0))


def _estimate_max_pruning_factor(points: np.ndarray) -> float:
    """Estimate the square root of the points' effective dimensionality, with a minimum of 1.

    A triangle-inequality bound measures distance along one dimension only, so it typically
    underestimates by this factor. A larger factor would prune typical neighbours, not just
    edge cases.
    """
    if len(points) < 2:
        return 1.0
    centered = points - points.mean(axis=0)
    variance = np.einsum("pd,pd->p", centered, centered).mean()
    rms_dot_product = np.sqrt(
        (np.einsum("pd,pd->p", centered[1:], centered[:-1]) ** 2).mean()
    )
    return max(variance / rms_dot_product, 1.0) if rms_dot_product else 1.0


@dataclass(frozen=True)
class VantagePointForest:
    """Array-backed balanced trees: node n covers a range of rows, and has children 2n and 2n + 1.

    A node's rows are split in half by descending norm until they form a band, and after that by
    their direction's distance from the node's vantage point. `shells[n]` bounds the distance of
    n's directions from its parent's vantage point, and `lengths[n]` bounds the norms of n's rows.
    """

    factor: float
    leaf_rows: int
    score_type = "double"

    def prepare(self, ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
        norms, points = _normalize_vectors(vectors)
        n_leaves = 1 << (max(len(ids) - 1, 0) // self.leaf_rows).bit_length()
        order = np.arange(len(ids))
        vantage_points = np.zeros((n_leaves, points.shape[1]))
        shells = np.zeros((2 * n_leaves, 2))
        ranges = np.zeros((2 * n_leaves, 2), int)
        norm_bounds = np.zeros((2 * n_leaves, 2))
        ranges[1] = 0, len(ids)
        for node in range(1, n_leaves):
            start, stop = ranges[node]
            rows = order[start:stop]
            half = (stop - start) // 2
            children = slice(2 * node, 2 * node + 2)
            if norms[rows].max() > _BAND_RATIO * norms[rows].min():
                ranking = np.argsort(-norms[rows], kind="stable")
                shells[children] = 0, 2
            else:
                node_points = points[rows]
                # A vantage point far from the centroid gives a wider spread of distances.
                vantage_points[node] = node_points[
                    np.argmin(node_points @ node_points.mean(axis=0))
                ]
                distances = _unit_sphere_distances(node_points, vantage_points[node])
                ranking = np.argsort(distances, kind="stable")
                shells[children] = distances[ranking[[[0, half - 1], [half, -1]]]]
            order[start:stop] = rows[ranking]
            ranges[children] = (start, start + half), (start + half, stop)
            halves = np.split(norms[order[start:stop]], [half])
            norm_bounds[children] = [
                (child_norms.min(), child_norms.max()) for child_norms in halves
            ]
        tree = {
            "vantages": vantage_points,
            "shells": shells,
            "ranges": ranges,
            "lengths": norm_bounds,
        }
        tree["largest_factor"] = _estimate_max_pruning_factor(points)
        return tree | {"ids": ids[order], "vectors": vectors[order]}

    def search(
        self,
        block: dict,
        query_ids: np.ndarray,
        queries: np.ndarray,
        floors: np.ndarray,
        k: int,
    ) -> Hits:
        return _TreeSearch(block, query_ids, queries, floors, k, self.factor).run()


class _TreeSearch:
    """Batched traversal of one tree. Each query tracks its own top-k results and search radius."""

    def __init__(self, tree: dict, query_ids, queries, floors, k: int, factor: float):
        self.tree = tree
        self.query_ids = query_ids
        self.queries = queries
        self.floors, self.factor = floors.copy(), factor
        self.lengths, self.points = _normalize_vectors(queries)
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.first_leaves = np.zeros(len(queries), int)
        self.n_leaves = len(tree["vantages"])

    def run(self) -> Hits:
        query_idx = np.arange(len(self.queries))
        self._descend(1, query_idx)
        self._backtrack(1, query_idx)
        rows, columns = np.nonzero(self.scores > -np.inf)
        return rows, self.ids[rows, columns], self.scores[rows, columns]

    def _gaps(self, node: int, query_idx: np.ndarray) -> np.ndarray:
        """Return the triangle-inequality lower bound on distance for each child and query."""
        distances = _unit_sphere_distances(
            self.points[query_idx], self.tree["vantages"][node]
        )
        shells = self.tree["shells"][2 * node : 2 * node + 2]
        return np.maximum(shells[:, :1] - distances, distances - shells[:, 1:])

    def _radii(self, node: int, query_idx: np.ndarray) -> np.ndarray:
        """Return each query's search radius for `node`; -inf if no row can reach its threshold."""
        min_norm, max_norm = self.tree["lengths"][node]
        scaled_thresholds = self.floors[query_idx] / self.lengths[query_idx]
        # When the cosine is negative, the row with the smallest norm scores highest.
        cosines = scaled_thresholds / np.where(
            scaled_thresholds > 0, max_norm, min_norm
        )
        return np.where(
            cosines > 1 + _ROUNDING_TOLERANCE,
            -np.inf,
            np.sqrt(np.maximum(2 - 2 * cosines, 0)),
        )

    def _descend(self, node: int, query_idx: np.ndarray) -> None:
        """Scan the leaf that each query falls into, to get an initial search radius."""
        if node >= self.n_leaves:
            self.first_leaves[query_idx] = node
            self._scan(node, query_idx)
        elif len(query_idx):
            nearest_side = np.argmin(self._gaps(node, query_idx), axis=0)
            for side in (0, 1):
                self._descend(2 * node + side, query_idx[nearest_side == side])

    def _backtrack(self, node: int, query_idx: np.ndarray) -> None:
        if node >= self.n_leaves:
            self._scan(node, query_idx[self.first_leaves[query_idx] != node])
        elif len(query_idx):
            factor = min(self.factor, self.tree["largest_factor"])
            for side, lower_bounds in enumerate(self._gaps(node, query_idx)):
                radii = self._radii(2 * node + side, query_idx)
                self._backtrack(
                    2 * node + side,
                    query_idx[factor * lower_bounds <= radii + _ROUNDING_TOLERANCE],
                )

    def _scan(self, leaf: int, query_idx: np.ndarray) -> None:
        rows = slice(*self.tree["ranges"][leaf])
        ids = self.tree["ids"][rows]
        # Unlike matmul, einsum rounds a pair the same way at any position, which preserves ties.
        scores = np.einsum(
            "qd,xd->qx", self.queries[query_idx], self.tree["vectors"][rows]
        )
        eligible = (scores >= self.floors[query_idx, None]) & (
            ids != self.query_ids[query_idx, None]
        )
        has_candidates = eligible.any(axis=1)
        query_idx = query_idx[has_candidates]
        scores = np.where(eligible, scores, -np.inf)[has_candidates]
        ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_idx], scores])
        top_k_idx = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[query_idx] = np.take_along_axis(ids, top_k_idx, axis=1)
        self.scores[query_idx] = np.take_along_axis(scores, top_k_idx, axis=1)
        self.floors[query_idx] = np.maximum(
            self.floors[query_idx], self.scores[query_idx, -1]
        )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_nonzero = exists(vector, lambda x: x != 0)
    is_valid = col("vec_id").isNotNull() & all_finite(vector) & is_nonzero
    return df.filter(is_valid).select(
        col("vec_id").cast("long").alias("id"),
        vector.cast("array<double>").alias("vector"),
    )


def nearest_neighbors(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    factor: float = 5.0,
    shard_rows: int = 8192,
    leaf_rows: int = 64,
) -> DataFrame:
    """Return each query's approximate top k by inner product, as query_id, rank, vec_id and score.

    Every row of `data` is indexed. A subtree is pruned if `factor` times its distance lower bound
    exceeds the query's radius. A factor of 1 is exact; larger values trade recall for speed.
    To preserve recall, the factor is capped at sqrt(d) for a shard whose directions have effective
    dimensionality d. Scores are always exact, and ties are broken by the smaller vec_id.

    Both inputs need vec_id and embedding; other columns are ignored. Rows with the query's own id
    are excluded. If there are fewer than k candidates, all are returned. Rows with a null id, and
    vectors that are null, zero or have a null or non-finite component, are filtered out. Shorter
    vectors are zero-padded. Duplicate rows in `data` count separately. Queries that share an id are
    deduplicated, keeping the smallest vector. If either input is empty, the result is empty.
    """
    if factor < 1 or leaf_rows < 2:
        raise ValueError("factor must be at least 1, and leaf_rows at least 2")
    index = CellIndex(
        _select_valid_vectors(data), VantagePointForest(factor, leaf_rows), shard_rows
    )
    return index.top_k(_select_valid_vectors(queries), k)
