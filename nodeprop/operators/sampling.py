"""Uniform neighbour sampling for a single layer or for multi-layer mini-batches."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    posexplode,
    sort_array,
    transform,
)

from nodeprop.functions.draws import sample_distinct_integers, random_bits
from nodeprop.functions.integers import floor_div
from nodeprop.operators.graph import Graph
from nodeprop.operators.numbering import with_position_per_key
from nodeprop.operators.skew import skew_join
from nodeprop.session import get_shuffle_partitions
from nodeprop.sources.workspace import materialize_bucketed

PAGE_SIZE = 256

TRAINING_FANOUTS = (20, 20)


def get_scoring_config(n_layers: int) -> tuple[tuple[int, ...], int]:
    """Return the fan-outs (input layer first) and the batch size used to score test papers."""
    if n_layers <= 2:
        return (50,) * n_layers, 600
    return (40,) * (n_layers - 1) + (10,), 200


def _plan_fetches(requests: pa.RecordBatch, fanout: int) -> pa.RecordBatch:
    """Sample edge positions for each request and group them into one row per page.

    `offsets` holds the positions within the page, or null if all of the node's edges are selected.
    """
    degree = requests["degree"].to_numpy()
    exceeds_fanout = degree > fanout
    n_sampled = np.minimum(degree, fanout)
    request_idx = np.repeat(np.arange(len(degree)), n_sampled)
    slot = np.arange(len(request_idx)) - (np.cumsum(n_sampled) - n_sampled)[request_idx]
    position = slot.copy()
    sampled = sample_distinct_integers(
        degree[exceeds_fanout], fanout, requests["draw"].to_numpy()[exceeds_fanout]
    )
    position[exceeds_fanout[request_idx]] = sampled.ravel()

    page, offset = np.divmod(position, PAGE_SIZE)
    starts = np.flatnonzero((slot == 0) | (page != np.roll(page, 1)))
    bounds = np.append(starts, len(slot)).astype(np.int32)
    selects_all = pa.array(~exceeds_fanout[request_idx[starts]])
    offsets = pa.ListArray.from_arrays(
        bounds, offset.astype(np.int32), mask=selects_all
    )
    fetches = requests.drop_columns(["degree", "draw"]).take(request_idx[starts])
    fetches = fetches.append_column("page", pa.array(page[starts]))
    fetches = fetches.append_column("first_slot", pa.array(slot[starts], pa.int32()))
    return fetches.append_column("offsets", offsets)


class NeighborSampler:
    """Samples incoming edges without replacement, at a cost independent of node degree.

    Each node's sources are numbered once and stored in pages of PAGE_SIZE. Sampling picks positions
    and fetches only the pages that contain them, so a hub's edges are never read in full. The pages
    are bucketed, so only the requests are shuffled. If the edges have a `rel` column, each relation
    is sampled independently.
    """

    def __init__(self, graph: Graph, seed: int = 0):
        self.graph, self.seed = graph, seed
        self._owner = [column for column in graph.edges.columns if column != "src"]
        numbered_edges = with_position_per_key(
            graph.edges, self._owner, graph.degree_bound
        )
        page = floor_div(col("position"), PAGE_SIZE).alias("page")
        edges_by_page = numbered_edges.groupBy(
            *self._owner, col("n_rows").alias("degree"), page
        )
        pages = edges_by_page.agg(sort_array(collect_list("src")).alias("content"))
        self._pages = materialize_bucketed(pages, [*self._owner, "page"])
        degrees = self._pages.filter(col("page") == 0).select(*self._owner, "degree")
        self._degrees = materialize_bucketed(degrees, ["dst"])

    def draw(
        self, requests: DataFrame, fanout: int, anew_for: Sequence[str] = ()
    ) -> DataFrame:
        """Sample neighbours of each requested `dst`, as `sources` and `first_slot` per fetched page.

        Requests share a sample if and only if they match on `dst` and the `anew_for` columns.
        """

        def plan_partition(batches):
            return (_plan_fetches(batch, fanout) for batch in batches)

        # Even a hub is requested only once per part of a batch, so these joins have no hot keys.
        with_degree_df = requests.join(self._degrees, "dst")
        base_schema = with_degree_df.drop("degree").schema
        seeded_df = with_degree_df.withColumn(
            "draw", random_bits("neighbors", self.seed, *anew_for, *self._owner)
        )
        schema = (
            f"{base_schema.toDDL()}, page bigint, first_slot int, offsets array<int>"
        )
        fetched_df = seeded_df.mapInArrow(plan_partition, schema).join(
            self._pages, [*self._owner, "page"]
        )
        sampled_sources = transform("offsets", lambda offset: col("content")[offset])
        return fetched_df.select(
            *base_schema.names,
            "first_slot",
            coalesce(sampled_sources, "content").alias("sources"),
        )

    def blocks(self, seeds: DataFrame, fanouts: Sequence[int]) -> DataFrame:
        """Sample all layers for the seed nodes (batch_id, node_idx, ...), adding a `layer` column.

        The last layer samples neighbours of the seeds, and each earlier layer samples neighbours of
        the next layer's destinations and sources. Additional seed columns split a batch into parts
        that share the batch's samples.
        """
        keys = [column for column in seeds.columns if column != "node_idx"]
        dst_nodes = seeds.withColumnRenamed("node_idx", "dst")
        layers = []
        for layer, fanout in reversed(list(enumerate(fanouts))):
            # The frontier is small relative to its samples, so Spark must not coalesce its partitions.
            frontier = dst_nodes.repartition(
                get_shuffle_partitions(seeds.sparkSession), *keys, "dst"
            )
            requests = frontier.distinct().withColumn("layer", lit(layer))
            layers.append(self.draw(requests, fanout, anew_for=["batch_id", "layer"]))
            dst_nodes = layers[-1].select(*keys, explode(touched_nodes()).alias("dst"))
        return reduce(DataFrame.unionByName, layers)

    def affected_nodes(self, fanouts: Sequence[int]) -> DataFrame:
        """Return the nodes, as node_idx, whose sampled `blocks` would omit at least one edge."""
        edges, affected = self.graph.edges, None
        for fanout in fanouts:
            truncated = self._degrees.filter(col("degree") > fanout).select("dst")
            if affected is not None:
                outgoing_edges = skew_join(
                    edges, affected.toDF("src"), ["src"], "left_semi", profile=edges
                )
                truncated = truncated.union(affected).union(
                    outgoing_edges.select("dst")
                )
            affected = truncated.distinct()
        return affected.toDF("node_idx")


def touched_nodes() -> Column:
    """Return an array of a sample's source nodes followed by its destination."""
    return array_append("sources", col("dst"))


def explode_sampled_edges(samples: DataFrame) -> DataFrame:
    """Return one row per sampled edge, with its `src` and its index per destination as `slot`."""
    passthrough_cols = samples.drop("first_slot", "sources").columns
    edges = samples.select("*", posexplode("sources").alias("offset", "src"))
    return edges.select(
        *passthrough_cols, (col("first_slot") + col("offset")).alias("slot"), "src"
    )


def block_degrees(samples: DataFrame) -> DataFrame:
    """Return each source's out-degree in its block, as (batch_id, layer, rel, src, part, leaving).

    A block is one layer and relation of a whole batch. There is a row for every part that samples
    the source, unless its out-degree is 1. An edge shared by several parts is counted once.
    """
    edges = explode_sampled_edges(samples)
    source_keys = ["batch_id", "layer", "rel", "src"]
    out_degrees = edges.groupBy(*source_keys).agg(
        count_distinct("dst", "slot").alias("leaving")
    )
    return (
        edges.select(*source_keys, "part")
        .distinct()
        .join(out_degrees.filter("leaving > 1"), source_keys)
    )
