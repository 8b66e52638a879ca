"""Connected components using per-partition union-find and graph contraction across partitions."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by

from nodeprop.llm.arrays import Batches, mix64
from nodeprop.llm.frames import materialize
from nodeprop.operators.skew import skew_join

_ROOT_SCHEMA = "node long, root long, priority long"


def union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node 0 .. n_nodes - 1."""
    parent = np.arange(n_nodes)
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def _find_local_roots(batches: Batches, seed: int | None) -> Batches:
    """Map each node in a partition to the lowest-priority node of its local component.

    Priorities are pseudorandom, or equal to the node ids if `seed` is None.
    """
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        endpoint_priorities = nodes = np.concatenate(endpoints, axis=1).ravel()
        if seed is not None:
            endpoint_priorities = mix64(mix64(nodes) + np.uint64(seed)).view(np.int64)
        priority, first_indices, local_ids = np.unique(
            endpoint_priorities, return_index=True, return_inverse=True
        )
        root = union_find(len(priority), *local_ids.reshape(2, -1))
        node = nodes[first_indices]
        yield pa.record_batch(
            {"node": node, "root": node[root], "priority": priority[root]}
        )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, profile: DataFrame
) -> DataFrame:
    joined = skew_join(df, mapping.toDF(column, "new"), [column], "left", profile)
    return joined.withColumn(column, coalesce("new", column)).select(*df.columns)


def connected_components(
    edges: DataFrame, task_links: int = 1_000_000, seed: int = 0
) -> DataFrame:
    """Label each `node` of the edges (a, b) with `component`, the smallest node connected to it.

    Each task runs union-find on about `task_links` edges. If several tasks are needed, nodes with
    the same lowest-priority root are contracted, and the smaller graph is solved recursively.
    Random priorities shrink even a long chain by a constant factor per round. Edges are partitioned
    by both endpoints, so those of a high-degree node are spread across all tasks.
    """
    edges = materialize(edges.select("a", "b"))
    n_tasks = edges.count() // task_links + 1
    if n_tasks == 1:
        roots = edges.coalesce(1).mapInArrow(
            partial(_find_local_roots, seed=None), _ROOT_SCHEMA
        )
        return materialize(roots.select("node", col("root").alias("component")))

    roots = edges.repartition(n_tasks, "a", "b").mapInArrow(
        partial(_find_local_roots, seed=seed), _ROOT_SCHEMA
    )
    best_roots = materialize(
        roots.groupBy("node").agg(min_by("root", "priority").alias("root"))
    )
    root_labels = materialize(
        best_roots.groupBy("root").agg(F.min("node").alias("component"))
    )
    clusters = materialize(
        skew_join(best_roots, root_labels, ["root"], profile=best_roots).select(
            "node", "component"
        )
    )
    contracted = _relabel_nodes(
        _relabel_nodes(edges, "a", clusters, edges), "b", clusters, edges
    )
    merged = connected_components(
        contracted.filter("a != b").distinct(), task_links, seed + 1
    )
    return materialize(_relabel_nodes(clusters, "component", merged, clusters))
