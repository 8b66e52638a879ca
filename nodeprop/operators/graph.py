"""Build graphs from citations and compute node degrees."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    length,
    lit,
    pmod,
    stack,
    struct,
    when,
    xxhash64,
)

from nodeprop.domain import N_CLASSES, RELATIONS
from nodeprop.operators.skew import (
    HotKeys,
    repartition_round_robin,
    fits_broadcast,
    skew_join,
    repeat_rows,
)
from nodeprop.session import get_default_parallelism, task_bytes
from nodeprop.sources.workspace import checkpoint, checkpoint_with_metrics

# 2**11 registers give a distinct count with a standard error of 2.3%.
SKETCH_BITS = 11


def _filter_known_endpoints(
    edges: DataFrame, papers: DataFrame, profile: DataFrame
) -> DataFrame:
    for endpoint in ("src", "dst"):
        paper_ids = papers.select(col("node_idx").alias(endpoint))
        edges = skew_join(edges, paper_ids, [endpoint], "left_semi", profile)
    return edges.select("src", "dst", "copies")


def _drop_null_endpoints(citations: DataFrame) -> DataFrame:
    return citations.filter(col("src").isNotNull() & col("dst").isNotNull())


def distinct_citations(citations: DataFrame, papers: DataFrame) -> DataFrame:
    """Deduplicate citations between known papers into (src, dst, copies), counting their rows."""
    non_null = _drop_null_endpoints(citations)
    deduplicated = non_null.groupBy("src", "dst").agg(count("*").alias("copies"))
    return _filter_known_endpoints(deduplicated, papers, non_null)


def counted_citations(citations: DataFrame, papers: DataFrame) -> DataFrame:
    """Like `distinct_citations`, but skip deduplication when that avoids a shuffle."""
    if not fits_broadcast(papers.select("node_idx")):
        return distinct_citations(citations, papers)
    non_null = _drop_null_endpoints(citations)
    return _filter_known_endpoints(
        non_null.withColumn("copies", lit(1).cast("long")), papers, non_null
    )


def to_undirected(citations: DataFrame) -> DataFrame:
    """Put the smaller id of each citation in src, so that mutual citations become duplicates."""
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return _drop_null_endpoints(citations).select(*endpoints)


def _edge_struct(src: str, dst: str, *extra_fields: Column) -> Column:
    return struct(*extra_fields, col(src).alias("src"), col(dst).alias("dst"))


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse, without duplicating self-loops."""
    forward = _edge_struct("src", "dst")
    backward = _edge_struct("dst", "src")
    is_self_loop = col("src") == col("dst")
    directions = when(is_self_loop, array(forward)).otherwise(array(forward, backward))
    return edges.select(inline(directions), *edges.drop("src", "dst").columns)


def self_loops(papers: DataFrame) -> DataFrame:
    return papers.select(col("node_idx").alias("src"), col("node_idx").alias("dst"))


def bidirectional_edges(citations: DataFrame, papers: DataFrame) -> DataFrame:
    """Return the distinct citation edges between known papers, in both directions."""
    return add_reverse_edges(
        distinct_citations(to_undirected(citations), papers).drop("copies")
    )


def training_edges(
    citations: DataFrame, papers: DataFrame, one_loop: bool = False
) -> DataFrame:
    """Return `bidirectional_edges` plus a self-loop per paper.

    A paper that cites itself gets two self-loops unless `one_loop` is set.
    """
    if one_loop:
        citations = citations.filter(col("src") != col("dst"))
    return bidirectional_edges(citations, papers).unionByName(self_loops(papers))


def walk_edges(citation_counts: DataFrame, papers: DataFrame) -> DataFrame:
    """Return (src, dst, copy) with one edge per copy of a citation, plus a self-loop per paper."""
    loops = self_loops(papers).withColumn("copy", lit(-1))
    return repeat_rows(citation_counts, "copies").unionByName(loops)


def typed_edges(
    citations: DataFrame, papers: DataFrame, relations: Sequence[str] = RELATIONS
) -> DataFrame:
    """Return (rel, src, dst) for distinct citations (`cite`), reverses (`cite_by`) and self-loops."""
    cite, cite_by, self_loop = (lit(name).alias("rel") for name in RELATIONS)
    directions = array(
        _edge_struct("src", "dst", cite), _edge_struct("dst", "src", cite_by)
    )
    citation_edges = distinct_citations(citations, papers).select(inline(directions))
    edges = citation_edges.unionByName(
        self_loops(papers).select(self_loop, "src", "dst")
    )
    return edges.filter(col("rel").isin(*relations))


def relation_index(relations: Sequence[str]) -> Column:
    """Return the zero-based index of `rel` in `relations`, or 0 for a graph without relations."""
    if not relations:
        return lit(0)
    return (array_position(lit(list(relations)), col("rel")) - 1).cast("int")


def _degree_increments(edges: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each edge's contribution to its endpoints' degrees as (node_idx, out_deg, in_deg)."""
    copies = col("copies") if "copies" in edges.columns else lit(1).cast("long")
    zero = lit(0).cast("long")
    increments = stack(lit(2), "src", copies, zero, "dst", zero, copies)
    return edges.select(
        increments.alias("node_idx", "out_deg", "in_deg"), *passthrough_cols
    )


def degrees(edges: DataFrame, papers: DataFrame | None = None) -> DataFrame:
    """Return (node_idx, out_deg, in_deg), weighted by `copies` if `edges` has that column.

    Isolated nodes get a row of zeros if `papers` is given.
    """
    increments = _degree_increments(edges)
    if papers is not None:
        increments = increments.union(papers.select("node_idx", lit(0), lit(0)))
    totals = F.sum("out_deg").alias("out_deg"), F.sum("in_deg").alias("in_deg")
    return increments.groupBy("node_idx").agg(*totals)


@dataclass(frozen=True)
class Graph:
    """Materialized edges (src, dst[, rel][, weight]) between `nodes`, with edge and node counts.

    Except for self-loops, edges are unique within a relation. If the graph has `clusters`
    (node_idx, cluster), they are used to partition the work. `loop_relation` names a relation that
    consists of exactly one self-loop per node.
    """

    edges: DataFrame
    nodes: DataFrame
    n_edges: int
    n_nodes: int
    relations: tuple[str, ...] = ()
    clusters: DataFrame | None = None
    loop_relation: str | None = None

    @classmethod
    def store(
        cls, edges: DataFrame, nodes: DataFrame, relations: tuple[str, ...] = ()
    ) -> "Graph":
        checkpointed, metrics = checkpoint_with_metrics(edges, n_edges=count("*"))
        return cls(checkpointed, nodes, metrics["n_edges"], nodes.count(), relations)

    @property
    def n_relations(self) -> int:
        return max(len(self.relations), 1)

    @property
    def degree_bound(self) -> int:
        """Upper bound on any node's in-degree. Hub detection can be skipped when it is small."""
        return min(self.n_relations * (self.n_nodes + 1), self.n_edges)

    def without_loop_relation(self) -> "Graph":
        """Return the graph without `loop_relation` if it is the last of several relations."""
        if self.n_relations == 1 or self.relations[-1] != self.loop_relation:
            return self
        edges = self.edges.filter(col("rel") != self.loop_relation)
        n_edges = self.n_edges - self.n_nodes
        relations = self.relations[:-1]
        return replace(
            self, edges=edges, n_edges=n_edges, relations=relations, loop_relation=None
        )

    def with_edge_counts(self, nodes: DataFrame) -> DataFrame:
        """Add the arrays `out_edges` and `in_edges`: degrees per relation, clamped to at least 1."""
        increments = _degree_increments(
            self.edges.withColumn("rel", relation_index(self.relations)), "rel"
        )
        rel_indices = range(self.n_relations)

        def sum_by_relation(degree_col: str) -> Column:
            totals = (
                F.sum(when(col("rel") == idx, col(degree_col))) for idx in rel_indices
            )
            return array(*(greatest(total, lit(1)) for total in totals))

        counts = increments.groupBy("node_idx").agg(
            sum_by_relation("out_deg").alias("out_edges"),
            sum_by_relation("in_deg").alias("in_edges"),
        )
        ones = array_repeat(lit(1).cast("long"), self.n_relations)
        filled_cols = {name: coalesce(name, ones) for name in ("out_edges", "in_edges")}
        return nodes.join(counts, "node_idx", "left").withColumns(filled_cols)


def compute_degrees(citations: DataFrame, papers: DataFrame) -> DataFrame:
    """Compute each paper's citation out_deg and in_deg, and training_deg in the training graph."""
    citation_increments = _degree_increments(
        counted_citations(citations, papers)
    ).withColumn("training_deg", lit(0))
    training_increments = training_edges(citations, papers).select(
        "dst", lit(0), lit(0), lit(1)
    )
    totals = (F.sum(name).alias(name) for name in ("out_deg", "in_deg", "training_deg"))
    return (
        citation_increments.union(training_increments).groupBy("node_idx").agg(*totals)
    )


def incoming_class_counts(
    edges: DataFrame,
    papers: DataFrame,
    known_labels: DataFrame,
    relations: Sequence[str],
) -> DataFrame:
    """Count in-neighbours per paper and relation, in total and by their class in `known_labels`."""
    src_labels = known_labels.select(col("node_idx").alias("src"), "label")
    neighbor_labels = skew_join(edges, src_labels, ["src"], "left").withColumnRenamed(
        "dst", "node_idx"
    )
    paper_relations = papers.select(
        "node_idx", explode(lit(list(relations))).alias("rel")
    )
    class_counts = array(
        *(count_if(col("label") == label) for label in range(N_CLASSES))
    )
    return (
        neighbor_labels.unionByName(paper_relations, allowMissingColumns=True)
        .groupBy("node_idx", "rel")
        .agg(count("src").alias("n_neighbors"), class_counts.alias("class_counts"))
    )


def _estimate_union_size() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch"))


def _union_sketches_by_partition(
    edges: DataFrame, sketches: DataFrame, n_partitions: int
) -> DataFrame:
    """Return (dst, n, estimate): each node's incoming sketch count and their union's cardinality.

    Destination nodes are hash-partitioned, and a sketch is shuffled to each partition at most once.
    """
    # Edges are bidirectional, so a paper's out-degree is also its in-degree.
    hubs = HotKeys(sketches.selectExpr("src AS dst", "count"), ["dst"], counted=True)
    partition_id = (
        pmod(xxhash64("dst", "_salt"), lit(n_partitions)).cast("int").alias("part")
    )
    routes = (
        hubs.salt(edges).select("src", partition_id, "dst").repartition("src", "part")
    )
    receivers = routes.groupBy("src", "part").agg(
        collect_list("dst").alias("receivers")
    )
    messages = receivers.join(sketches.drop("count").hint("merge"), "src").drop("src")
    partial_unions = (
        repartition_round_robin(messages, "part", n_partitions)
        .select("part", explode("receivers").alias("dst"), "sketch")
        .groupBy("part", "dst")
        .agg(count("*").alias("n"), hll_union_agg("sketch").alias("sketch"))
    )

    # Only salted hubs span several partitions, so only their sketches need another shuffle.
    is_salted = col("is_hot")
    partial_results = hubs.mark(partial_unions).select(
        "dst",
        "n",
        when(is_salted, col("sketch")).alias("sketch"),
        when(~is_salted, hll_sketch_estimate("sketch")).alias("estimate"),
    )
    estimate = coalesce(F.max("estimate"), _estimate_union_size())
    return partial_results.groupBy("dst").agg(
        F.sum("n").alias("n"), estimate.alias("estimate")
    )


def estimate_two_hop_reach(citations: DataFrame, papers: DataFrame) -> DataFrame:
    """Count the papers within one hop (exact) and two hops (estimated) of each paper.

    Enumerating two-hop pairs is quadratic in a hub's degree. Instead, every paper sends a
    fixed-size HyperLogLog sketch of its neighbours along its edges, partitioned if the copies do
    not fit in one task. Estimates vary slightly with the order in which sketches are merged.
    """
    spark = papers.sparkSession
    edges = checkpoint(training_edges(citations, papers, one_loop=True))
    sketch = hll_sketch_agg("dst", SKETCH_BITS).alias("sketch")
    sketches, metrics = checkpoint_with_metrics(
        edges.groupBy("src").agg(count("*").alias("count"), sketch),
        n_bytes=F.sum(col("count") * length("sketch")),
    )
    n_partitions = math.ceil((metrics["n_bytes"] or 0) / task_bytes(spark))
    if n_partitions > 1:
        reach = _union_sketches_by_partition(
            edges, sketches, max(n_partitions, get_default_parallelism(spark))
        )
    else:
        messages = HotKeys(edges, ["src"]).join(
            edges, sketches.drop("count").hint("merge")
        )
        reach = messages.groupBy("dst").agg(
            count("*").alias("n"), _estimate_union_size().alias("estimate")
        )
    return reach.selectExpr(
        "dst AS node_idx", "n AS one_hop", "greatest(estimate, n) AS two_hops"
    )
