"""A graph's edges, cut up so that a vector is sent only once however many edges leave its node.

Nodes live in *blocks*, which are small enough for a task to hold their whole vectors. Several
blocks form a *band*, of whose vectors a task holds one slice of columns. The edges from one band
into one block are a *chunk*: a single row, with four bytes for each edge. A hub's edges fall into
as many chunks as there are bands or blocks, so it needs no special care.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, row_number, xxhash64

from nodeprop.functions.matrices import from_byte_planes, to_byte_planes
from nodeprop.functions.segments import LocalEdges
from nodeprop.operators.graph import Graph, relation_index
from nodeprop.operators.skew import repartition_round_robin, skew_join
from nodeprop.session import get_default_parallelism, task_bytes
from nodeprop.sources.workspace import materialize_packed, temporary_table

# The relation number of the rows that list a block's own nodes.
NODE_LIST_BAND = -1
MISSING_NODE_ERROR = "every end of an edge needs exactly one row among the nodes"

MIN_TASK_SIZE = 8_000
EDGE_BYTES = 64

_NUMBER_BYTES = 8
_SLOT_BYTES = 4
_BLOCKS_PER_TASK = 8

# `nodes` are ascending ids. In a chunk they are the destinations of its `edges`.
_CHUNK_SCHEMA = (
    "block int, band int, rel int, to_targets boolean, nodes binary, edges binary"
)


def _build_chunk_row(
    block, band, rel, to_targets, nodes, sizes=(), sources=()
) -> pa.Table:
    numbers = {"block": block, "band": band, "rel": rel}
    columns = {name: pa.array([number], pa.int32()) for name, number in numbers.items()}
    edges = to_byte_planes(
        np.concatenate([[len(sizes)], sizes, sources]).astype(np.int32)[:, None]
    )
    lists = {"nodes": [nodes.tobytes()], "edges": [edges]}
    return pa.table(columns | {"to_targets": [to_targets]} | lists)


def decode_chunk(edges: bytes | pa.Buffer) -> list[np.ndarray]:
    """How many edges enter each of a chunk's destinations, and the slots of their sources."""
    numbers = from_byte_planes(edges, len(edges) // _SLOT_BYTES, np.int32).ravel()
    return np.split(numbers[1:], numbers[:1])


class SpilledChunks:
    """The chunks of a band with `n_slots`, kept in an empty `file` to be read many times."""

    def __init__(self, file: BinaryIO, n_slots: int):
        self._file = file
        self._n_slots = n_slots
        self._spans = {False: [], True: []}

    def add(self, block: int, to_targets: bool, edges: pa.Buffer) -> None:
        self._spans[to_targets].append(
            (block, self._file.tell(), self._file.write(edges))
        )

    def edges(self, to_targets: bool) -> Iterator[tuple[int, LocalEdges]]:
        """Each block with the edges into its nodes, or into its targets."""
        for block, start, length in self._spans[to_targets]:
            self._file.seek(start)
            sizes, src = decode_chunk(self._file.read(length))
            dst = np.repeat(np.arange(len(sizes)), sizes)
            yield block, LocalEdges(src, dst, self._n_slots, len(sizes))


def count_replicas(n_slices: int, n_cores: float) -> int:
    """Among how many tasks, each with a copy of the chunks, a band's slices are shared out."""
    return math.ceil(n_slices / math.ceil(n_slices / math.ceil(n_cores)))


def _build_node_lists(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("node_idx")
    block = nodes["block"][0].as_py()
    ids = nodes["node_idx"].to_numpy()
    targets = ids[nodes["is_target"].to_numpy()]
    return pa.concat_tables(
        [
            _build_chunk_row(block, 0, NODE_LIST_BAND, False, ids),
            _build_chunk_row(block, 0, NODE_LIST_BAND, True, targets),
        ]
    )


def _pack_chunks(edges: pa.Table, n_bands: int) -> pa.Table:
    if edges["slot"].null_count:
        raise ValueError(MISSING_NODE_ERROR)
    block, band = divmod(edges["chunk"][0].as_py(), n_bands)
    relation, dst, slot = (edges[name].to_numpy() for name in ("rel", "dst", "slot"))
    rows = []
    for number in np.unique(relation):
        chosen = np.flatnonzero(relation == number)
        nodes, owner, sizes = np.unique(
            dst[chosen], return_inverse=True, return_counts=True
        )
        sources = np.sort(owner << 32 | slot[chosen]) & 0xFFFFFFFF
        rows.append(_build_chunk_row(block, band, number, False, nodes, sizes, sources))
    return pa.concat_tables(rows)


def _filter_to_targets(batches):
    for chunk in (row for batch in batches for row in batch.to_pylist()):
        nodes, wanted = (
            np.frombuffer(chunk[name], np.int64) for name in ("nodes", "wanted")
        )
        sizes, sources = decode_chunk(chunk["edges"])
        if (kept := np.isin(nodes, wanted)).any():
            place = chunk["block"], chunk["band"], chunk["rel"], True
            edges = nodes[kept], sizes[kept], sources[np.repeat(kept, sizes)]
            yield from _build_chunk_row(*place, *edges).to_batches()


@dataclass(frozen=True)
class Layout:
    """How many bands and blocks a graph has, and how many bytes of a message make a slice."""

    n_bands: int
    n_blocks: int
    slice_bytes: int

    @property
    def blocks_per_band(self) -> int:
        return self.n_blocks // self.n_bands


def plan_layout(
    graph: Graph, message_bytes: int, input_bytes: int = 0, n_hops: int = 1
) -> Layout:
    """The cut that shuffles least among those that fit in memory and keep the cores busy.

    Each band adds partial results, and each slice adds a number to every one of them. The edges are
    copied at most once for each core. A band's slice is planned at half a task's bytes. A block,
    with `input_bytes` for each of its nodes, is planned at an eighth, as it is copied on its way in
    and out. With a single band, `n_hops` can be taken for the shuffles of one.
    """
    spark = graph.edges.sparkSession
    room = task_bytes(spark)
    n_rows = graph.n_edges + graph.n_nodes
    busy = max(min(get_default_parallelism(spark), n_rows // MIN_TASK_SIZE), 1)
    n_numbers = math.ceil(message_bytes / _NUMBER_BYTES)

    def cut(slice_bytes: int) -> tuple[int, int, int, int]:
        n_slices = math.ceil(message_bytes / slice_bytes)
        for_cores = busy / (n_slices * graph.n_relations)
        n_bands = math.ceil(max(for_cores, 2 * graph.n_nodes * slice_bytes / room))
        n_partials = min(n_bands * graph.n_nodes * graph.n_relations, graph.n_edges)
        n_copies = min(
            n_slices,
            math.ceil(get_default_parallelism(spark) / (n_bands * graph.n_relations)),
        )
        n_shuffled = n_copies * _SLOT_BYTES * (graph.n_edges + n_partials)
        n_shuffled += n_partials * (message_bytes + n_slices * _NUMBER_BYTES)
        return (
            n_shuffled * (n_hops if n_bands > 1 else 1),
            n_bands,
            n_partials,
            slice_bytes,
        )

    widths = {math.ceil(n_numbers / n_slices) for n_slices in range(1, n_numbers + 1)}
    _, n_bands, n_partials, slice_bytes = min(
        cut(_NUMBER_BYTES * width) for width in widths
    )

    node_bytes = graph.n_relations * message_bytes + input_bytes
    n_bytes = max(
        n_partials * message_bytes + graph.n_nodes * node_bytes, n_rows * EDGE_BYTES
    )
    per_band = math.ceil(max(_BLOCKS_PER_TASK * n_bytes / room, busy) / n_bands)
    return Layout(n_bands, n_bands * per_band, slice_bytes)


class BandedGraph:
    """A graph's stored `rows`: its chunks, and the list of each block's nodes.

    Those marked `to_targets` hold only what concerns the nodes that meet the condition `targets`.
    Block b lies in band b % n_bands. Its node number n has the slot
    n * blocks_per_band + b // n_bands there, and no block has more than `longest` nodes.
    """

    def __init__(self, graph: Graph, layout: Layout, targets: Column | None):
        self.layout, self._graph = layout, graph
        n_bands = layout.n_bands
        nodes = graph.nodes.select(
            "node_idx", lit(targets).eqNullSafe(True).alias("is_target")
        )
        number = row_number().over(Window.partitionBy("block").orderBy("node_idx")) - 1
        slot = number * layout.blocks_per_band + expr(f"int(block div {n_bands})")
        places = temporary_table(self.with_block(nodes).withColumn("slot", slot))
        last_slot = places.agg(F.max("slot")).first()[0] or 0
        self.longest = last_slot // layout.blocks_per_band + 1

        edges = graph.edges.select(
            "src", "dst", relation_index(graph.relations).alias("rel")
        )
        slots = places.select(
            col("node_idx").alias("src"), "slot", col("block").alias("home")
        )
        edges = skew_join(edges, slots, ["src"], "left", profile=graph.edges)
        chunk = col("block") * n_bands + coalesce("home", lit(0)) % n_bands
        edges = self.with_block(edges, "dst").select(
            chunk.alias("chunk"), "rel", "dst", "slot"
        )
        chunks = self.group(edges, "chunk").applyInArrow(
            lambda its_edges: _pack_chunks(its_edges, n_bands), _CHUNK_SCHEMA
        )
        lists = self.group(places).applyInArrow(_build_node_lists, _CHUNK_SCHEMA)
        self.rows = materialize_packed(chunks.union(lists))
        if targets is not None:
            wanted = self.rows.filter("to_targets").select(
                "block", col("nodes").alias("wanted")
            )
            chunks = self.rows.filter(col("rel") != NODE_LIST_BAND).join(
                wanted.hint("merge"), "block"
            )
            self.rows = self.rows.union(
                materialize_packed(chunks.mapInArrow(_filter_to_targets, _CHUNK_SCHEMA))
            )

    def deal(self, rows: DataFrame, number: str = "block") -> DataFrame:
        """Partition by block or chunk. A task takes several, one after the other."""
        n_blocks = self.layout.n_blocks
        n_cores = get_default_parallelism(rows.sparkSession)
        n_tasks = n_cores * math.ceil(n_blocks / (n_cores * _BLOCKS_PER_TASK))
        return repartition_round_robin(rows, number, min(n_tasks, n_blocks))

    def group(self, rows: DataFrame, number: str = "block") -> GroupedData:
        return self.deal(rows, number).groupBy(number)

    def with_block(self, rows: DataFrame, node: str = "node_idx") -> DataFrame:
        """Add the `block` of each row's `node`. The nodes of a cluster share one."""
        key = col(node)
        if self._graph.clusters is not None:
            clusters = self._graph.clusters.select(
                col("node_idx").alias(node), "cluster"
            )
            if node == "node_idx":
                rows = rows.join(clusters, node, "left")
            else:
                rows = skew_join(
                    rows, clusters, [node], "left", profile=self._graph.edges
                )
            key = coalesce("cluster", node)
        block = pmod(xxhash64(key), lit(self.layout.n_blocks)).cast("int")
        return rows.withColumn("block", block).drop("cluster")
