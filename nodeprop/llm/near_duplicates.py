"""Group near-duplicate documents using SuperMinHash, LSH banding, verification and union-find.

LSH buckets are never expanded into all their pairs. Identical shingle sets are deduplicated first.
Each bucket member is then verified against the bucket's *pivot*, its smallest id, which resolves
most buckets. If a pivot's members still span several connected components, the cross-component
pairs are compared exactly in bounded-size tiles, which return only the edges that merge components.
Large, heavily overlapping pivots are merged first to avoid comparing a pair once per band.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from nodeprop.functions.integers import ceil_div
from nodeprop.llm.arrays import Batches, list_array, rebatch_by_size
from nodeprop.llm.components import connected_components, union_find
from nodeprop.llm.frames import (
    select_id_and_text,
    materialize,
    unwrap_row,
    filter_duplicate_keys,
    wrap_row,
)
from nodeprop.llm.superminhash import band_keys, shingle_sets, compute_signatures
from nodeprop.operators.skew import HotKeys, skew_join

# Target number of shingles per tile side, and number of shingle columns per matrix multiplication.
SHINGLES_PER_TILE = 1_000_000
_COLUMNS_PER_BATCH = 4096

_TILE_KEYS = ("pivot", "low", "high")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair with similarity s shares no band with probability about (1 - s ** band_slots) ** n_bands:
    by default 5 in a million at the threshold, and 5 in 100 million at 0.8. `tile_documents` is the
    target number of documents per tile side; pairs that share a band are found with any value.
    """

    percent: int = 75
    shingle_words: int = 5
    n_bands: int = 32
    band_slots: int = 4
    seed: int = 0
    tile_documents: int = 512

    def links(self, intersection_size, size, other_size):
        """Return whether the Jaccard similarity meets the threshold. Accepts columns or arrays."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of `docs`.

    Documents are linked if their full word shingle sets meet the similarity threshold. component_id
    is the smallest doc_id in the connected component, and only that document is kept. A text shorter
    than one shingle is a single shingle. Null and empty texts have no shingles and are never linked.

    Rows with the same doc_id are treated as one document with the links of all its texts. A row with
    a null doc_id is never linked, has a null component_id and is kept. Other columns are ignored.
    Each text is processed in full by one task, regardless of length. Empty input gives empty output.
    """
    texts = select_id_and_text(docs)
    sketches = materialize(
        texts.mapInArrow(
            partial(_compute_sketches, similarity=similarity),
            "doc_id long, n_shingles long, digest binary, bands array<long>",
        )
    )
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    has_copies = (count("*") > 1).alias("has_copies")
    canonical_aggs = F.min("doc_id").alias("doc_id"), first("bands").alias("bands")
    unique_sketches = materialize(
        valid_sketches.groupBy("digest").agg(*canonical_aggs, has_copies)
    )
    canonical_docs = unique_sketches.filter("has_copies").select(
        "digest", col("doc_id").alias("b")
    )
    digests = valid_sketches.select("digest", col("doc_id").alias("a"))
    exact_edges = skew_join(
        digests, canonical_docs, ["digest"], profile=digests
    ).select("a", "b")
    members = materialize(_find_pivot_members(unique_sketches))

    # The ids grow with the corpus, so never broadcast them; a hash join avoids sorting the texts.
    candidate_ids = members.select(
        explode(array("doc_id", "pivot")).alias("doc_id")
    ).distinct()
    doc_shingles = materialize(
        texts.join(
            candidate_ids.hint("shuffle_hash"), "doc_id", "left_semi"
        ).mapInArrow(
            partial(_compute_shingle_sets, similarity=similarity),
            "doc_id long, shingles array<long>",
        )
    )
    components = connected_components(
        _verify_pivot_links(members, doc_shingles, similarity).unionByName(exact_edges)
    )
    member_edges = materialize(
        _find_member_links(members, doc_shingles, components, similarity)
    )
    if not member_edges.isEmpty():
        components = connected_components(
            member_edges.unionByName(components.toDF("a", "b"))
        )

    labelled = _with_component(sketches.select("doc_id", "n_shingles"), components)
    is_kept = col("doc_id").eqNullSafe(col("component"))
    return labelled.withColumn("kept", is_kept).withColumnRenamed(
        "component", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `docs` that `group_near_duplicates` marks as kept, unchanged."""
    duplicate_ids = materialize(
        group_near_duplicates(docs, similarity).filter(~col("kept")).select("doc_id")
    )
    return unwrap_row(
        wrap_row(docs, doc_id=col("doc_id")).join(duplicate_ids, "doc_id", "left_anti")
    )


def _compute_sketches(batches: Batches, similarity: SimilarityConfig) -> Batches:
    n_bands = similarity.n_bands
    for batch in rebatch_by_size(batches, n_rows=4096):
        shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        signatures = compute_signatures(
            shingles, offsets, n_bands * similarity.band_slots, similarity.seed
        )
        keys = band_keys(signatures, n_bands)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(shingle_set)
                    for shingle_set in np.split(shingles, offsets[1:-1])
                ],
                "bands": list_array(np.arange(len(offsets)) * n_bands, keys.ravel()),
            }
        )


def _compute_shingle_sets(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for batch in rebatch_by_size(batches):
        shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        yield batch.select(["doc_id"]).append_column(
            "shingles", list_array(offsets, shingles)
        )


def _find_pivot_members(sketches: DataFrame) -> DataFrame:
    """Return distinct (pivot, doc_id) pairs matching each bucket's smallest id to its other members."""
    buckets = sketches.select("doc_id", explode("bands").alias("key"))
    members = filter_duplicate_keys(buckets, pivot=F.min("doc_id"))
    return (
        members.filter(col("doc_id") != col("pivot"))
        .select("pivot", "doc_id")
        .distinct()
    )


def _verify_pivot_links(
    members: DataFrame, doc_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the member-to-pivot edges whose exact Jaccard similarity meets the threshold."""
    pivot_shingles = doc_shingles.toDF("pivot", "other")
    member_shingles = members.hint("shuffle_hash").join(doc_shingles, "doc_id")
    pairs = skew_join(member_shingles, pivot_shingles, ["pivot"], profile=members)
    set_columns = (array_intersect("shingles", "other"), "shingles", "other")
    matches = pairs.filter(
        similarity.links(*(F.size(column).cast("long") for column in set_columns))
    )
    return matches.select(col("doc_id").alias("a"), col("pivot").alias("b"))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _filter_multi_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs in more than one component."""
    is_multi_component = (F.min("component") != F.max("component")).alias("mixed")
    keys = materialize(
        df.groupBy(key)
        .agg(count("*").alias("count"), is_multi_component)
        .filter("mixed")
    )
    return HotKeys(keys, [key], counted=True).join(df, keys.select(key), "left_semi")


def _find_member_links(
    members: DataFrame,
    doc_shingles: DataFrame,
    components: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find the remaining cross-component edges by comparing members of the same pivot."""
    unresolved = materialize(
        _filter_multi_component_keys(_with_component(members, components), "pivot")
    )

    # A cross-component edge depends only on shingles that also occur in other components. Documents
    # that share only some boilerplate have too few of those and are pruned here.
    candidates = doc_shingles.join(
        unresolved.select("doc_id", "component").distinct(), "doc_id"
    )
    version = F.hash("shingles").alias("version")
    size = F.size("shingles").alias("size")
    with_sizes = materialize(
        candidates.select("doc_id", "component", version, size, "shingles")
    )
    shingles = with_sizes.withColumn("shingle", explode("shingles")).drop("shingles")
    shared_by_doc = _filter_multi_component_keys(shingles, "shingle").groupBy(
        "doc_id", "version", "size"
    )
    shared_sets = shared_by_doc.agg(collect_set("shingle").alias("shingles")).drop(
        "version"
    )
    n_shared = F.size("shingles").cast("long")
    can_meet_threshold = similarity.links(n_shared, n_shared, col("size"))
    eligible_docs = materialize(shared_sets.filter(can_meet_threshold))
    eligible_members = materialize(
        unresolved.join(eligible_docs.select("doc_id"), "doc_id", "left_semi")
    )
    tile_input = _merge_overlapping_pivots(
        eligible_members, similarity.tile_documents
    ).join(eligible_docs, "doc_id")

    # Repartition explicitly, or Spark would keep all of a pivot's tiles in the task that joined its plan.
    tiles = (
        _assign_tiles(tile_input, similarity.tile_documents)
        .repartition(*_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
    )
    return tiles.applyInArrow(
        lambda tile: _find_tile_links(tile, similarity), "a long, b long"
    )


def _merge_overlapping_pivots(members: DataFrame, tile_documents: int) -> DataFrame:
    """Reassign the (pivot, doc_id, component) rows of overlapping pivots to one pivot if cheaper.

    Variants of the same template share a pivot in every band. Each pivot that fills at least an
    eighth of a tile side picks a merge target (`host`): the largest pivot it shares a member with.
    Pivots are merged into their target only if the union needs fewer tile rows than they do
    separately. Either way, a pivot's members stay together, so no candidate pair is lost.
    """

    def estimate_tile_rows(n_members: Column) -> Column:
        return n_members * ceil_div(n_members, tile_documents)

    pivot_sizes = materialize(
        members.groupBy("pivot").count().filter(8 * col("count") >= tile_documents)
    )
    if pivot_sizes.isEmpty():
        return members
    hot_keys = HotKeys(pivot_sizes, ["pivot"], counted=True)
    with_sizes = hot_keys.join(members, pivot_sizes)
    largest_pivots = with_sizes.groupBy("doc_id").agg(
        F.max(struct("count", "pivot")).alias("largest")
    )
    merge_target = F.max("largest")["pivot"].alias("host")
    proposals = materialize(
        with_sizes.join(largest_pivots, "doc_id")
        .groupBy("pivot", "count")
        .agg(merge_target)
    )

    unmerged_costs = proposals.groupBy("host").agg(
        F.sum(estimate_tile_rows(col("count"))).alias("apart")
    )
    merged_cost = estimate_tile_rows(count_distinct("doc_id")).alias("pooled")
    costs = (
        hot_keys.join(members, proposals)
        .groupBy("host")
        .agg(merged_cost)
        .join(unmerged_costs, "host")
    )
    accepted_targets = costs.filter(col("pooled") < col("apart")).select("host")
    merges = skew_join(
        proposals, accepted_targets, ["host"], "left_semi", profile=proposals
    )
    reassigned = hot_keys.join(members, merges, "left").withColumn(
        "pivot", coalesce("host", "pivot")
    )
    return materialize(reassigned.select(*members.columns).distinct())


def _assign_tiles(members: DataFrame, tile_documents: int) -> DataFrame:
    """Split each pivot's members into blocks and replicate them to their block's (low, high) tiles.

    Members of the pivot's largest component need not be compared with each other. They are assigned
    to the last blocks, and no tile pairs two of those blocks.
    """
    load = greatest(lit(1 / tile_documents), F.size("shingles") / SHINGLES_PER_TILE)
    # Integer sums are order-independent, so a retried task produces the same blocks.
    scale = 2**20
    loads = members.groupBy("pivot", "component").agg(
        F.sum(ceil(load * scale)).alias("load"),
        F.sum(F.size("shingles")).alias("count"),
    )
    plans = loads.groupBy("pivot").agg(
        F.max(struct("load", "component"))["component"].alias("largest"),
        ceil(F.max("load") / scale).alias("n_last"),
        ceil((F.sum("load") - F.max("load")) / scale).alias("n_first"),
        # The rows are wide, so count each shingle as a row when detecting hot pivots.
        F.sum("count").alias("count"),
    )
    plans = materialize(plans.filter(col("n_first") > 0))
    with_plans = HotKeys(plans, ["pivot"], counted=True).join(members, plans)

    in_largest = col("component") == col("largest")
    n_first = col("n_first")
    doc_hash = xxhash64("doc_id")
    block = when(in_largest, n_first + pmod(doc_hash, "n_last")).otherwise(
        pmod(doc_hash, n_first)
    )
    n_partners = when(in_largest, n_first).otherwise(n_first + col("n_last"))
    partner = explode(sequence(lit(0), n_partners - 1))
    replicated = with_plans.withColumn("block", block).withColumn("partner", partner)
    low = least("block", "partner")
    high = greatest("block", "partner")
    return replicated.select(
        "pivot",
        low.alias("low"),
        high.alias("high"),
        "block",
        "component",
        "size",
        "shingles",
    )


def _find_tile_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the components linked by matches between the tile's two blocks."""
    block = tile["block"].to_numpy()
    sizes = tile["size"].to_numpy().astype(np.int64)
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )
    overlaps = _intersection_sizes(tile["shingles"].combine_chunks(), left, right)
    matches = np.nonzero(similarity.links(overlaps, sizes[left, None], sizes[right]))
    component_ids, indices = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    roots = component_ids[
        union_find(
            len(component_ids), indices[left[matches[0]]], indices[right[matches[1]]]
        )
    ]
    return pa.table(
        {"a": component_ids[roots != component_ids], "b": roots[roots != component_ids]}
    )


def _intersection_sizes(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets at indices `left` and `right`."""
    elements = sets.flatten().to_numpy()
    order = np.argsort(elements)
    rows = pc.list_parent_indices(sets).to_numpy()[order]
    columns = np.cumsum(np.diff(elements[order], prepend=elements[order[:1]]) != 0)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, columns[-1] + 1, _COLUMNS_PER_BATCH):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_BATCH]))
        incidence = np.zeros((len(sets), columns[batch][-1] - start + 1), np.float32)
        incidence[rows[batch], columns[batch] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps
