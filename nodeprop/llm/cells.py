"""A top-k inner-product join over Voronoi cells, based on Lu et al. (2012).

1. Data and queries are partitioned by their nearest pivot, and each cell is split into *rings* by
   distance from the pivot. Adjacent rings are packed into *regions* of one block each. A ring that
   is too large for one block forms its own region and is hash-partitioned into blocks by id.
2. Each query searches one block of its home region. This yields its *floor*, a lower bound on the
   score of its k-th result.
3. Per-ring statistics give an upper bound on the score of any row in the ring. Each query is routed
   only to regions with an upper bound at or above its floor, and is cogrouped with their blocks.

A `BlockSearch` implementation defines how blocks are stored and searched.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from nodeprop.functions.integers import ceil_div
from nodeprop.functions.matrices import pack_matrix, unpack_matrix
from nodeprop.functions.vectors import is_finite
from nodeprop.llm.arrays import (
    Batches,
    list_array,
    list_offsets,
    pack_arrays,
    unpack_arrays,
)
from nodeprop.llm.frames import materialize

logger = logging.getLogger(__name__)

# Limit the size of collected and broadcast data, and of the sample used to fit the pivots.
MAX_PIVOTS = 4096
RINGS_PER_CELL = 16
SAMPLE_PER_PIVOT = 16
MIN_SAMPLE_SIZE = 2048
# Tables that would fill fewer than MIN_BLOCKS use smaller blocks, so pruning is still possible.
MIN_BLOCKS = 32
MIN_BLOCK_ROWS = 512
# Queries search their home region in groups. Routed queries are salted into lanes, so one task
# searches a block for at most about LANE_QUERIES queries.
QUERIES_PER_GROUP = 512
LANE_QUERIES = 32_768
_ROWS_PER_BATCH = 1024
_BOUNDS_PER_BATCH = 2**20

# Outer ring boundaries, as fractions of the maximum possible distance |vector| + |pivot|.
_RING_BOUNDARIES = 2.0 ** (np.arange(1 - RINGS_PER_CELL, 0) / 2)

_BLOCK_SCHEMA = "region long, block long, arrays binary"
_QUERY_GROUP_SCHEMA = "home array<long>, queries binary, routes array<struct<region: long, n_queries: long>>"
_ROUTED_QUERY_SCHEMA = "home array<long>, region long, queries binary"

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class BlockSearch(Protocol):
    score_type: str

    def prepare(self, ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
        """Build the arrays to store for a block. Input rows are sorted by ascending id."""

    def search(
        self,
        block: dict,
        query_ids: np.ndarray,
        queries: np.ndarray,
        floors: np.ndarray,
        k: int,
    ) -> Hits:
        """Return each query's top k rows as (query index, id, score) arrays.

        Rows that have the query's own id or score below its floor are excluded.
        """


def all_finite(vector: Column) -> Column:
    """Check that the vector is not null and contains no null, NaN or infinite values."""
    return coalesce(forall(vector, lambda x: is_finite(x)), lit(False))


@dataclass(frozen=True)
class RoutingStats:
    """Statistics used to route queries to regions.

    Per non-empty ring: its cell, maximum distance from the pivot and maximum vector norm.
    Per region: the index of its first ring among the non-empty rings, and its block count.
    """

    pivots: np.ndarray
    cells: np.ndarray
    radii: np.ndarray
    norms: np.ndarray
    first_rings: np.ndarray
    n_blocks: np.ndarray

    def reaches(self, queries: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """Return a query-by-region mask of where a row could score at least the query's floor.

        Uses the upper bound q.x <= q.p + |q| |x - p|.
        """
        n_chunks = len(queries) * len(self.cells) // _BOUNDS_PER_BATCH + 1
        masks = []
        for chunk in np.array_split(np.arange(len(queries)), n_chunks):
            query_norms = np.linalg.norm(queries[chunk], axis=1)[:, None]
            ball_bounds = (queries[chunk] @ self.pivots.T)[
                :, self.cells
            ] + query_norms * self.radii
            tolerance = 1e-9 * query_norms * (self.norms + self.radii)
            ring_mask = (
                np.minimum(ball_bounds, query_norms * self.norms) + tolerance
                >= floors[chunk, None]
            )
            masks.append(np.logical_or.reduceat(ring_mask, self.first_rings, axis=1))
        return np.concatenate(masks)


def _to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    value_mask = np.arange(width) < np.diff(list_offsets(vectors))[:, None]
    matrix[value_mask] = vectors.flatten().to_numpy()
    return matrix


def _find_nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    half_sq_norms = (pivots**2).sum(axis=1) / 2
    chunks = np.array_split(vectors, len(vectors) // _ROWS_PER_BATCH + 1)
    return np.concatenate(
        [np.argmin(half_sq_norms - chunk @ pivots.T, axis=1) for chunk in chunks]
    )


def _fit_pivots(data: DataFrame, n_pivots: int, width: int) -> np.ndarray:
    """Run a few k-means iterations on a bounded sample. Pivots affect performance, not results."""
    sample_size = max(SAMPLE_PER_PIVOT * n_pivots, MIN_SAMPLE_SIZE)
    sample_table = data.orderBy(xxhash64("id"), "vector").limit(sample_size).toArrow()
    sample = _to_padded_matrix(sample_table["vector"].combine_chunks(), width)
    pivots = sample[:n_pivots].copy() if len(sample) else np.zeros((1, width))
    for _ in range(5):
        cells = _find_nearest_pivots(sample, pivots)
        sums = np.zeros_like(pivots)
        np.add.at(sums, cells, sample)
        sizes = np.bincount(cells, minlength=len(pivots))[:, None]
        np.divide(sums, sizes, out=pivots, where=sizes > 0)
    return _order_by_proximity(pivots)


def _order_by_proximity(pivots: np.ndarray) -> np.ndarray:
    """Order pivots by greedy nearest-neighbour traversal, so nearby cells get nearby indices."""
    half_sq_norms = (pivots**2).sum(axis=1) / 2
    order = [0]
    while len(order) < len(pivots):
        half_sq_norms[order[-1]] = np.inf
        order.append(np.argmin(half_sq_norms - pivots @ pivots[order[-1]]))
    return pivots[order]


def _assign_to_rings(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Return each row's id, packed vector, global ring index, distance from its pivot and norm."""
    broadcast_pivots = df.sparkSession.sparkContext.broadcast(pivots)

    def assign_rings(batches: Batches) -> Batches:
        for batch in batches:
            vectors = _to_padded_matrix(
                batch["vector"], broadcast_pivots.value.shape[1]
            )
            cells = _find_nearest_pivots(vectors, broadcast_pivots.value)
            nearest_pivots = broadcast_pivots.value[cells]
            distances, norms, pivot_norms = (
                np.linalg.norm(matrix, axis=1)
                for matrix in (vectors - nearest_pivots, vectors, nearest_pivots)
            )
            relative_distances = distances / np.maximum(
                norms + pivot_norms, np.finfo(float).tiny
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "vector": pack_matrix(vectors),
                    "ring": cells * RINGS_PER_CELL
                    + np.searchsorted(_RING_BOUNDARIES, relative_distances),
                    "distance": distances,
                    "norm": norms,
                }
            )

    truncated = df.withColumn("vector", F.slice("vector", 1, pivots.shape[1]))
    return materialize(
        truncated.mapInArrow(
            assign_rings,
            "id long, vector binary, ring long, distance double, norm double",
        )
    )


def _pack_rings_into_regions(ring_sizes: np.ndarray, block_rows: int) -> np.ndarray:
    """Greedily pack consecutive rings into block-sized regions and return each one's first ring."""
    first_rings, remaining_capacity = [], 0
    for ring, size in enumerate(ring_sizes.tolist()):
        if size > remaining_capacity:
            first_rings.append(ring)
            remaining_capacity = block_rows
        remaining_capacity -= size
    return np.array(first_rings, np.int64)


def _cogroup_by_keys(left: DataFrame, right: DataFrame, *keys: str):
    # Re-alias the columns so that DataFrames with shared lineage can be cogrouped.
    left, right = (df.toDF(*df.columns).groupBy(*keys) for df in (left, right))
    return left.cogroup(right)


class CellIndex:
    """An index of (id, vector) rows, partitioned by region and block. Vectors are zero-padded."""

    def __init__(self, data: DataFrame, method: BlockSearch, block_rows: int):
        self._spark = data.sparkSession
        self._method = method
        n_rows, width = data.agg(count("*"), F.max(F.size("vector"))).first()
        n_pivots = min(
            n_rows // SAMPLE_PER_PIVOT + 1, 8 * math.isqrt(n_rows) + 1, MAX_PIVOTS
        )
        block_rows = min(block_rows, max(n_rows // MIN_BLOCKS, MIN_BLOCK_ROWS))
        self._pivots = _fit_pivots(data, n_pivots, width or 1)
        with_rings = _assign_to_rings(data, self._pivots)

        ring_stats = (
            with_rings.groupBy("ring")
            .agg(F.max("distance"), F.max("norm"), count("*"))
            .toArrow()
        )
        rings, radii, norms, sizes = (
            column.to_numpy() for column in ring_stats.sort_by("ring").columns
        )
        first_rings = _pack_rings_into_regions(sizes, block_rows)
        self._n_blocks = -(-np.add.reduceat(sizes, first_rings) // block_rows)
        self._summaries = self._spark.sparkContext.broadcast(
            (
                self._pivots,
                rings // RINGS_PER_CELL,
                radii,
                norms,
                first_rings,
                self._n_blocks,
            )
        )
        # Queries can fall into rings that have no data, so map those to the preceding region.
        all_rings = np.arange(len(self._pivots) * RINGS_PER_CELL)
        regions = np.searchsorted(rings[first_rings[1:]], all_rings, side="right")
        self._regions = self._everywhere(ring=all_rings, region=regions)
        self._block_counts = self._everywhere(
            region=np.arange(len(first_rings)), n_blocks=self._n_blocks
        )

        with_blocks = self._placed(with_rings).withColumn(
            "block", pmod(xxhash64("id"), "n_blocks")
        )
        blocks = with_blocks.groupBy("region", "block")
        self._blocks = materialize(
            blocks.applyInArrow(
                lambda table: _prepare_block(table, method), _BLOCK_SCHEMA
            )
        )

    def top_k(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top k matches of each (id, vector) query: query_id, rank, vec_id and score.

        Ties are broken by smallest id. Logs the fraction of query-block pairs left after pruning.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        hit_schema = f"query_id long, vec_id long, score {self._method.score_type}"
        search_kwargs = {"method": self._method, "k": k}
        home_results = self._with_home_block(queries).applyInArrow(
            partial(_search_home_region, summaries=self._summaries, **search_kwargs),
            f"{_QUERY_GROUP_SCHEMA}, n_queries long, n_pairs long, hits array<struct<{hit_schema}>>",
        )
        groups = materialize(home_results)
        if logger.isEnabledFor(logging.INFO):
            (blocks_per_query,) = groups.agg(
                F.sum("n_pairs") / F.sum("n_queries")
            ).first()
            searched_fraction = (blocks_per_query or 0) / max(self._n_blocks.sum(), 1)
            logger.info(
                "%.1f%% of all query-block pairs are searched", 100 * searched_fraction
            )
        remote_hits = self._with_needed_blocks(groups).applyInArrow(
            partial(_search_remote_region, **search_kwargs), hit_schema
        )

        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window)
        hits = groups.select(inline("hits")).unionByName(remote_hits)
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            f"rank <= {k}"
        )

    def _everywhere(self, **columns: np.ndarray) -> DataFrame:
        """Create a broadcast lookup table, which should have at most one row per ring."""
        return broadcast(self._spark.createDataFrame(pa.table(columns)))

    def _placed(self, df: DataFrame) -> DataFrame:
        with_regions = df.join(self._regions, "ring").join(self._block_counts, "region")
        return with_regions.select("region", "n_blocks", "id", "vector")

    def _with_home_block(self, queries: DataFrame):
        deduplicated = queries.groupBy("id").agg(F.min("vector").alias("vector"))
        with_regions = self._placed(_assign_to_rings(deduplicated, self._pivots))
        n_groups = ceil_div(count("*"), QUERIES_PER_GROUP).alias("n_groups")
        with_group_counts = with_regions.join(
            broadcast(with_regions.groupBy("region").agg(n_groups)), "region"
        )
        with_groups = with_group_counts.withColumn(
            "group", pmod(xxhash64("id"), "n_groups")
        )
        home_keys = with_groups.select(
            "region", "group", pmod("group", "n_blocks").alias("block")
        )
        home_blocks = home_keys.distinct().join(self._blocks, ["region", "block"])
        return _cogroup_by_keys(with_groups, home_blocks, "region", "group")

    def _with_needed_blocks(self, groups: DataFrame):
        query_counts = (
            groups.select(inline("routes")).groupBy("region").sum("n_queries").toArrow()
        )
        regions, n_queries = (column.to_numpy() for column in query_counts.columns)
        lane_counts = self._everywhere(
            region=regions, n_lanes=-(-n_queries // LANE_QUERIES)
        )

        def explode_range(count_col: str) -> Column:
            return explode(sequence(lit(0), col(count_col) - 1))

        routed = groups.select("home", "queries", "routes").mapInArrow(
            partial(_route_queries, summaries=self._summaries), _ROUTED_QUERY_SCHEMA
        )
        remote_queries = (
            routed.join(lane_counts, "region")
            .join(self._block_counts, "region")
            .withColumn("lane", pmod(xxhash64("queries"), "n_lanes"))
            .withColumn("block", explode_range("n_blocks"))
            .filter(array("region", "block") != col("home"))
        )
        replicated_blocks = self._blocks.join(lane_counts, "region").withColumn(
            "lane", explode_range("n_lanes")
        )
        return _cogroup_by_keys(
            remote_queries, replicated_blocks, "region", "block", "lane"
        )


def _prepare_block(table: pa.Table, method: BlockSearch) -> pa.Table:
    table = table.sort_by([("id", "ascending"), ("vector", "ascending")])
    arrays = method.prepare(table["id"].to_numpy(), unpack_matrix(table["vector"]))
    return table.select(["region", "block"])[:1].append_column(
        "arrays", [[pack_arrays(**arrays)]]
    )


def _hits_to_batch(query_ids: np.ndarray, hits: Hits) -> pa.RecordBatch:
    return pa.record_batch(
        {"query_id": query_ids[hits[0]], "vec_id": hits[1], "score": hits[2]}
    )


def _search_home_region(
    group: pa.Table, block: pa.Table, method: BlockSearch, k: int, summaries: Broadcast
) -> pa.Table:
    """Search a group's home block and return its queries, floors, routes and initial hits."""
    group = group.sort_by("id")
    home_region = group["region"][0].as_py()
    ids = group["id"].to_numpy()
    vectors = unpack_matrix(group["vector"])
    if block.num_rows:
        block_id = block["block"][0].as_py()
        arrays = unpack_arrays(block["arrays"][0].as_py())
    else:
        block_id = -1
        arrays = method.prepare(ids[:0], vectors[:0])
    query_indices, _, scores = hits = method.search(
        arrays, ids, vectors, np.full(len(ids), -np.inf), k
    )

    floors = np.where(
        np.bincount(query_indices, minlength=len(ids)) == k, np.inf, -np.inf
    )
    np.minimum.at(floors, query_indices, np.nextafter(scores.astype(float), -np.inf))
    stats = RoutingStats(*summaries.value)
    query_counts = stats.reaches(vectors, floors).sum(axis=0)
    pair_counts = query_counts * (
        stats.n_blocks - block.num_rows * (np.arange(len(query_counts)) == home_region)
    )
    target_regions = np.flatnonzero(pair_counts)
    routes = pa.record_batch(
        {"region": target_regions, "n_queries": query_counts[target_regions]}
    )
    row = {
        "home": [[home_region, block_id]],
        "queries": [pack_arrays(ids=ids, vectors=vectors, floors=floors)],
        "routes": list_array([0, len(target_regions)], routes.to_struct_array()),
        "n_queries": [len(ids)],
        "n_pairs": [len(ids) * block.num_rows + pair_counts.sum()],
        "hits": list_array(
            [0, len(scores)], _hits_to_batch(ids, hits).to_struct_array()
        ),
    }
    return pa.table(row)


def _route_queries(groups: Batches, summaries: Broadcast) -> Batches:
    """Yield one row per group and target region, with only the queries routed to that region."""
    stats = RoutingStats(*summaries.value)
    for batch in groups:
        for home, queries, routes in zip(*batch.columns):
            arrays = unpack_arrays(queries.as_py())
            region_mask = stats.reaches(arrays["vectors"], arrays["floors"])
            for region in routes.values.field("region").to_pylist():
                routed_arrays = {
                    name: values[region_mask[:, region]]
                    for name, values in arrays.items()
                }
                row = {
                    "home": home.as_py(),
                    "region": region,
                    "queries": pack_arrays(**routed_arrays),
                }
                yield pa.RecordBatch.from_pylist([row])


def _search_remote_region(
    visits: pa.Table, block: pa.Table, method: BlockSearch, k: int
) -> pa.Table:
    # Hash partitioning can leave a lane with no queries or a block with no rows.
    if not (visits.num_rows and block.num_rows):
        return pa.table({})
    groups = [unpack_arrays(group).values() for group in visits["queries"].to_pylist()]
    ids, vectors, floors = map(np.concatenate, zip(*groups))
    hits = method.search(
        unpack_arrays(block["arrays"][0].as_py()), ids, vectors, floors, k
    )
    return pa.table(_hits_to_batch(ids, hits))
