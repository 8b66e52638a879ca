"""Co-locate connected nodes so that each task needs few vectors from other partitions.

Clusters depend only on the graph, not on cores or memory. Nodes are ordered so that each cluster is
contiguous, then range-partitioned into tasks of any size (cf. Aydin, Bateni and Mirrokni, 2016).
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    max_by,
    row_number,
    when,
)

from nodeprop.functions.draws import random_bits, random_uniform
from nodeprop.operators.graph import Graph, degrees, self_loops
from nodeprop.operators.numbering import with_shuffled_running_totals
from nodeprop.operators.skew import skew_join
from nodeprop.session import get_shuffle_partitions
from nodeprop.sources.workspace import materialize_bucketed, temporary_table

MAX_CLUSTER_SIZE = 2048
N_ROUNDS = 5


def find_clusters(
    graph: Graph, most: int = MAX_CLUSTER_SIZE, n_rounds: int = N_ROUNDS
) -> DataFrame:
    """Return (node_idx, cluster) using label propagation with cluster size capped at `most`.

    The neighbours of a node with degree above `most` cannot fit in one cluster. Its edges are
    dropped, so no round has a hot key. A graph with `most` nodes or fewer is a single cluster.
    """
    nodes = graph.nodes.select("node_idx")
    if graph.n_nodes <= most:
        return nodes.withColumn("cluster", lit(0).cast("long"))
    edges = graph.edges.select("src", "dst").filter(col("src") != col("dst"))
    hubs = (
        degrees(edges).filter(greatest("in_deg", "out_deg") > most).select("node_idx")
    )
    hubs = temporary_table(hubs)
    for endpoint in ("src", "dst"):
        edges = skew_join(
            edges, hubs.toDF(endpoint), [endpoint], "left_anti", profile=graph.edges
        )
    edges = materialize_bucketed(edges.unionByName(self_loops(nodes)), ["src"])

    assignments = nodes.selectExpr(
        "node_idx AS src", "node_idx AS cluster", "1L AS size"
    )
    for round_idx in range(n_rounds):
        assignments = _propagate_labels(edges, assignments, most, round_idx)
    return temporary_table(assignments.selectExpr("src AS node_idx", "cluster"))


def _propagate_labels(
    edges: DataFrame, assignments: DataFrame, most: int, round_idx: int
) -> DataFrame:
    """Run one round, moving each node to its neighbours' most common cluster, subject to capacity.

    A node receives its current cluster through its self-loop, so `assignments` is read only once.
    """
    neighbor_clusters = edges.join(assignments.hint("shuffle_hash"), "src")
    by_dst = neighbor_clusters.repartition(
        get_shuffle_partitions(edges.sparkSession), "dst"
    )
    votes = by_dst.groupBy("dst", "cluster", "size").agg(
        F.count("*").alias("votes"), bool_or(col("src") == col("dst")).alias("is_own")
    )
    # All nodes use the same tie-breaker, so clusters form in few rounds.
    score = col("votes") + random_uniform("cluster", round_idx, "cluster")
    eligible_score = when(col("is_own") | (col("size") < most), score)
    proposals = votes.groupBy("dst").agg(
        max_by("cluster", eligible_score).alias("wanted"),
        (most - max_by("size", eligible_score)).alias("room"),
        F.max(when(col("is_own"), col("cluster"))).alias("own"),
    )
    new_members_first = (
        col("own") == col("wanted"),
        random_bits("turn", round_idx, "dst"),
        "dst",
    )
    rank = row_number().over(Window.partitionBy("wanted").orderBy(*new_members_first))
    cluster = when(rank <= col("room"), col("wanted")).otherwise(col("own"))
    new_assignments = proposals.select(
        col("dst").alias("src"), cluster.alias("cluster")
    )
    return new_assignments.withColumn(
        "size", F.count("*").over(Window.partitionBy("cluster"))
    )


def with_clusters(graph: Graph) -> Graph:
    """Return the graph with its clusters, computing them if they are missing."""
    return (
        replace(graph, clusters=find_clusters(graph))
        if graph.clusters is None
        else graph
    )


@dataclass(frozen=True)
class Cells:
    """A partitioning of a graph's `nodes`, each assigned a `cell` id in [0, `count`)."""

    nodes: DataFrame
    count: int

    @classmethod
    def cut(cls, graph: Graph, n_cells: int) -> "Cells":
        """Order the nodes, by cluster if available, and split them into ranges of equal weight.

        A node's weight is its in-degree plus one, so a hub can leave the following cells empty.
        """
        in_degrees = graph.edges.groupBy(col("dst").alias("node_idx")).count()
        nodes = graph.nodes.join(in_degrees, "node_idx", "left")
        if graph.clusters is None:
            sort_key = random_bits("cells", 0, "node_idx")
        else:
            nodes = nodes.join(graph.clusters, "node_idx", "left")
            sort_key = random_bits("cells", 0, coalesce("cluster", "node_idx"))
        weight = coalesce("count", lit(0)) + 1
        running_totals = with_shuffled_running_totals(
            nodes, sort_key, ["node_idx"], end=weight
        )
        start_fraction = (col("end") - weight) / max(graph.n_edges + graph.n_nodes, 1)
        cell = floor(start_fraction * n_cells).alias("cell")
        return cls(
            temporary_table(running_totals.select(*graph.nodes.columns, cell)), n_cells
        )
