"""Full-graph message passing.

Joining vectors to edges and grouping by destination would shuffle one vector per edge and skew a
hub's edges onto one task. Partitioning the edges by destination saves little on a large graph, as
the edges of one task then share few sources. `TiledGraph` therefore ships the narrow edge data to
the vectors instead (see `bands`):

* each block splits its nodes' messages into column slices and sends each slice once;
* each task receives a band's edge chunks once and reuses them to pool several slices of that band;
* each block merges its nodes' partial aggregates, at most one per band, and updates the nodes.

Only compressed packets are shuffled, never individual edges. `Tiles` partitions the edges by
destination instead, for operations that need both endpoints' full vectors in the same task.
"""

import math
import tempfile
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)

from nodeprop.domain import EMBEDDING_WIDTH, FEATURE_WIDTH
from nodeprop.functions.integers import ceil_div, floor_div
from nodeprop.functions.matrices import (
    compress,
    decompress,
    from_byte_planes,
    to_byte_planes,
    unpack_matrix,
)
from nodeprop.functions.segments import Segments
from nodeprop.operators.bands import (
    EDGE_BYTES,
    MISSING_NODE_ERROR,
    NODE_LIST_BAND,
    MIN_TASK_SIZE,
    BandedGraph,
    SpilledChunks,
    Layout,
    count_replicas,
    plan_layout,
)
from nodeprop.operators.deliveries import (
    split_packed_vectors,
    attach_packed_vectors,
    union_packed_vectors,
)
from nodeprop.operators.features import filter_valid_embeddings, usable_features
from nodeprop.operators.graph import Graph, relation_index
from nodeprop.operators.locality import Cells
from nodeprop.operators.pooling import Pooling, Slice, SlicedPooling
from nodeprop.operators.skew import (
    repartition_round_robin,
    group_round_robin,
    skew_join,
)
from nodeprop.session import (
    get_default_parallelism,
    get_hot_key_rows,
    task_bytes,
    get_wave_bytes,
)
from nodeprop.sources.workspace import PackedTableChain, checkpoint, temporary_table

# Maps node state (the non-message columns) and per-relation pooled messages to the new columns.
Update = Callable[[pa.Table, list[np.ndarray]], dict[str, pa.Array]]

# Maps a batch of input node columns to the nodes' `message` and state columns.
Preparation = Callable[[pa.RecordBatch], dict[str, pa.Array]]

# Maps node state to a mask of the nodes whose message stays fixed in the next hop, and the divisor
# that the other nodes apply to their pooled messages to get their next message.
Recurrence = Callable[[pa.Table], tuple[np.ndarray | bool, np.ndarray | float]]

# Iterative exchanges truncate their lineage after this many hops.
HOPS_PER_PLAN = 5

# At this many waves, a wave's shuffles are no larger than the messages still pending.
_MAX_WAVES = 4

# Waves materialize both the messages and the pooled results. Unless a node's messages exceed this
# many bytes, those copies use as much disk as the shuffle files that the waves free.
_WIDE_MESSAGE_THRESHOLD = 2048

_PREPARE_BATCH_SIZE = 2048

_PACKED_VECTOR_WIDTHS = {"x": FEATURE_WIDTH, "emb": EMBEDDING_WIDTH}

# A lane is one slice of one relation's messages. Edge chunks are shared by all lanes of a task and
# sort first.
_ALL_LANES = -1
_PACKET_SCHEMA = "block int, band int, lane int, kind int, content binary"
_MESSAGES, _ASKED, _CHUNK, _TARGETS_CHUNK, _COLUMNS, _PARTIALS, _POOLED, _RULES = range(
    8
)

_RULE_DTYPE = np.dtype([("receives", "?"), ("is_fixed", "?"), ("divisor", "f8")])

_TILE_SCHEMA = (
    "tile int, rel int, nodes array<bigint>, n_dst bigint, ends binary, weight binary"
)


def _index_edges(edges: pa.Table) -> pa.Table:
    """Encode a relation as one row: its node ids, destinations first, and edges as indices into them."""
    endpoints, node_ids = pd.factorize(np.concatenate([edges["dst"], edges["src"]]))
    weight = (
        edges["weight"].to_numpy().tobytes() if "weight" in edges.column_names else None
    )
    row = {
        "tile": edges["tile"][:1],
        "rel": edges["rel"][:1],
        "nodes": [node_ids],
        "n_dst": [int(endpoints[len(edges) - 1]) + 1],
        "ends": [endpoints.astype(np.int32).tobytes()],
        "weight": pa.array([weight], pa.binary()),
    }
    return pa.table(row)


def _index_tile(edges: pa.Table) -> pa.Table:
    edges = edges.sort_by([("dst", "ascending"), ("src", "ascending")])
    relations = edges["rel"].to_numpy()
    return pa.concat_tables(
        _index_edges(edges.filter(relations == rel)) for rel in np.unique(relations)
    )


def _count_tiles(graph: Graph, message_bytes: int) -> int:
    """Return enough tiles for each to fit in a task and, unless they would be tiny, to use every core."""
    spark = graph.edges.sparkSession
    n_rows = graph.n_edges + graph.n_nodes
    row_bytes = EDGE_BYTES
    if graph.n_nodes * graph.n_relations * message_bytes > task_bytes(spark):
        # A tile cannot hold every node's message, so budget for a distinct message per edge.
        row_bytes += message_bytes
    min_tiles = math.ceil(n_rows * row_bytes / task_bytes(spark))
    return max(
        min_tiles, min(get_default_parallelism(spark), n_rows // MIN_TASK_SIZE), 1
    )


def _find_hubs(graph: Graph, n_tiles: int) -> DataFrame | None:
    """Return (dst, pieces) for nodes with more incoming edges than an average tile, or None."""
    split_size = max(
        get_hot_key_rows(graph.edges.sparkSession), graph.n_edges // n_tiles
    )
    if graph.degree_bound <= split_size:
        return None
    n_splits = ceil_div(F.count("*"), split_size).alias("pieces")
    hubs = temporary_table(
        graph.edges.groupBy("dst").agg(n_splits).where(col("pieces") > 1)
    )
    return None if hubs.isEmpty() else hubs


def _hash_to_tile(node_col: str, n_tiles: int) -> Column:
    return pmod(xxhash64(node_col), lit(n_tiles)).cast("int")


@dataclass(frozen=True)
class Tiles:
    """A graph's edges partitioned into `count` tiles, stored as `rows` with _TILE_SCHEMA.

    If the graph was partitioned by cell, `of_cell` maps the `cell` column to its tile.
    """

    rows: DataFrame
    count: int
    has_split_hubs: bool
    of_cell: Column | None

    @classmethod
    def cut(
        cls, graph: Graph, message_bytes: int, cells: Cells | None = None
    ) -> "Tiles":
        """Partition the graph into tiles sized for `message_bytes`, keeping each cell in one tile."""
        n_tiles = _count_tiles(graph, message_bytes)
        cell_tile = None
        hubs = _find_hubs(graph, n_tiles)

        edges = graph.edges.withColumn("rel", relation_index(graph.relations))
        salt = lit(0)
        if hubs is not None:
            edges = skew_join(edges, hubs, ["dst"], "left", profile=graph.edges)
            salt = pmod(xxhash64("src"), coalesce("pieces", lit(1)))
        if cells is None and graph.clusters is not None:
            cells = Cells.cut(graph, n_tiles)
        if cells is None:
            nodes = graph.nodes.withColumn("tile", _hash_to_tile("node_idx", n_tiles))
            edges = edges.withColumn("tile", _hash_to_tile("dst", n_tiles))
        else:
            cell_tile = floor_div(col("cell") * n_tiles, cells.count).cast("int")
            nodes = cells.nodes.withColumn("tile", cell_tile)
            dst_tiles = nodes.selectExpr("node_idx AS dst", "tile")
            edges = skew_join(edges, dst_tiles, ["dst"], profile=graph.edges)
        self_loops = nodes.select(
            "tile",
            lit(NODE_LIST_BAND).alias("rel"),
            col("node_idx").alias("src"),
            col("node_idx").alias("dst"),
        )
        salted_tile = ((col("tile") + salt) % n_tiles).cast("int")
        tiled_df = edges.withColumn("tile", salted_tile).drop("pieces")
        tiled_df = tiled_df.unionByName(self_loops, allowMissingColumns=True)

        indexed_df = group_round_robin(tiled_df, "tile", n_tiles).applyInArrow(
            _index_tile, _TILE_SCHEMA
        )
        return cls(checkpoint(indexed_df), n_tiles, hubs is not None, cell_tile)

    @property
    def edges(self) -> DataFrame:
        """One row per tile and relation, holding all of its edges."""
        return self.rows.where(f"rel <> {NODE_LIST_BAND}")

    @property
    def homes(self) -> DataFrame:
        """The tile in which each node is updated, as (tile, node_idx)."""
        node_lists = self.rows.where(f"rel = {NODE_LIST_BAND}")
        return node_lists.select("tile", explode("nodes").alias("node_idx"))

    def group(self, df: DataFrame) -> GroupedData:
        return group_round_robin(df, "tile", self.count)


def _build_packet(
    block: int, band: int, lane: int, kind: int, content
) -> pa.RecordBatch:
    header = {"block": block, "band": band, "lane": lane, "kind": kind}
    columns = {name: pa.array([value], pa.int32()) for name, value in header.items()}
    return pa.record_batch(columns | {"content": pa.array([content], pa.binary())})


def _iter_packets(packets: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over packets as (block, band, lane, kind, content), without copying the content."""
    header_columns = (
        packets[name].to_pylist() for name in ("block", "band", "lane", "kind")
    )
    return zip(*header_columns, (content.as_buffer() for content in packets["content"]))


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _decode_node_lists(
    lists: pa.Table, to_targets: bool
) -> tuple[np.ndarray, dict[tuple, np.ndarray]]:
    """Return a block's node ids and, per (band, relation), the indices of that chunk's destinations."""
    rows = lists.filter(lists["to_targets"].to_numpy() == to_targets).to_pylist()
    ids_by_chunk = {
        (row["band"], row["rel"]): np.frombuffer(row["nodes"], np.int64) for row in rows
    }
    ids = ids_by_chunk.pop((0, NODE_LIST_BAND), np.empty(0, np.int64))
    index = pd.Index(ids)
    positions = {
        chunk: index.get_indexer(dst_ids) for chunk, dst_ids in ids_by_chunk.items()
    }
    if any((indices < 0).any() for indices in positions.values()):
        raise ValueError(MISSING_NODE_ERROR)
    return ids, positions


def _apply_recurrence(
    pooling: Pooling,
    messages: np.ndarray,
    rules: dict[int, np.ndarray],
    chunks: SpilledChunks,
) -> np.ndarray:
    """Advance one slice of a single-band graph's `messages` [node, block, column] by one hop."""
    next_messages = np.zeros_like(messages)
    flat_messages = messages.reshape(-1, messages.shape[2])
    for block, edges in chunks.edges(to_targets=False):
        dst_rows = np.flatnonzero(rules[block]["receives"])
        singleton_segments = Segments(np.arange(len(dst_rows)), len(dst_rows))
        pooled = pooling.finish(
            singleton_segments, pooling.partial(edges, flat_messages)
        )
        next_messages[dst_rows, block] = (
            pooled / rules[block]["divisor"][dst_rows, None]
        )
    for block, block_rules in rules.items():
        fixed_rows = np.flatnonzero(block_rules["is_fixed"])
        next_messages[fixed_rows, block] = messages[fixed_rows, block]
    return next_messages


@dataclass(frozen=True)
class _Hop:
    """Executor-side logic of one exchange, which starts with `n_recurring` hops of `recurrence`."""

    layout: Layout
    longest: int
    n_relations: int
    pooling: SlicedPooling
    update: Update
    to_targets: bool
    recurrence: Recurrence | None = None
    n_recurring: int = 0

    @property
    def slices(self) -> list[Slice]:
        return self.pooling.slices(self.layout.slice_bytes)

    @property
    def lanes(self) -> list[tuple[int, Slice]]:
        return [
            (relation, col_slice)
            for relation in range(self.n_relations)
            for col_slice in self.slices
        ]

    def own_columns(self, lists: pa.Table, nodes: pa.Table) -> pa.Table:
        """Select the node state passed to `update`. The block's `nodes` must be sorted by id."""
        receiver_ids, _ = _decode_node_lists(lists, self.to_targets)
        return nodes.drop_columns("message").take(
            np.searchsorted(nodes["node_idx"], receiver_ids)
        )

    def send(
        self, lists: pa.Table, nodes: pa.Table, include_state: bool = True
    ) -> pa.Table:
        """Build the outgoing packets for all of a block's `nodes`, which must be sorted by id."""
        block = lists["block"][0].as_py()
        ids = nodes["node_idx"].to_numpy()
        band, packets = block % self.layout.n_bands, []
        receiver_ids, positions = _decode_node_lists(lists, self.to_targets)
        receiver_rows = np.searchsorted(ids, receiver_ids)
        messages = np.hsplit(
            unpack_matrix(nodes["message"], self.pooling.dtype), self.n_relations
        )
        if include_state:
            state = _serialize_table(self.own_columns(lists, nodes))
            packets.append(
                _build_packet(block, band, block % len(self.lanes), _COLUMNS, state)
            )
        if self.n_recurring:
            rules = self._rules(lists, nodes)
            packets += [
                _build_packet(block, band, i, _RULES, rules)
                for i in range(len(self.lanes))
            ]
        for lane, (relation, col_slice) in enumerate(self.lanes):
            src_values = messages[relation][:, col_slice.sent]
            packets.append(
                _build_packet(block, band, lane, _MESSAGES, compress(src_values))
            )
            for (chunk_band, chunk_relation), rows in positions.items():
                if col_slice.asked is not None and chunk_relation == relation:
                    dst_values = messages[relation][
                        receiver_rows[rows], col_slice.asked
                    ]
                    packets.append(
                        _build_packet(
                            block, chunk_band, lane, _ASKED, dst_values.tobytes()
                        )
                    )
        return pa.Table.from_batches(packets)

    def _rules(self, lists: pa.Table, nodes: pa.Table) -> bytes:
        """Serialize one _RULE_DTYPE record for each of a block's `nodes`."""
        rules, (_, positions) = np.zeros(len(nodes), _RULE_DTYPE), _decode_node_lists(
            lists, to_targets=False
        )
        rules["is_fixed"], rules["divisor"] = self.recurrence(nodes)
        for rows in positions.values():
            rules["receives"][rows] = True
        return to_byte_planes(rules[:, None])

    def pool(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute partial aggregates from edge chunks and messages sorted by `task` and lane."""
        rows = (
            row
            for batch in batches
            for row in zip(batch["task"].to_pylist(), _iter_packets(batch))
        )
        for _, task_rows in groupby(rows, itemgetter(0)):
            with tempfile.TemporaryFile() as spill_file:
                chunks = SpilledChunks(
                    spill_file, self.longest * self.layout.blocks_per_band
                )
                for (band, lane), packets in groupby(
                    map(itemgetter(1), task_rows), itemgetter(1, 2)
                ):
                    if lane == _ALL_LANES:
                        for block, _, _, kind, content in packets:
                            chunks.add(block, kind == _TARGETS_CHUNK, content)
                    else:
                        yield from self._pool_lane(band, lane, packets, chunks)

    def _pool_lane(
        self, band: int, lane: int, packets: Iterator[tuple], chunks: SpilledChunks
    ) -> Iterator[pa.RecordBatch]:
        (_, col_slice), dtype, dst_values, rules = (
            self.lanes[lane],
            self.pooling.dtype,
            {},
            {},
        )
        width = len(col_slice.sent)
        messages = np.empty((self.longest, self.layout.blocks_per_band, width), dtype)
        for block, _, _, kind, content in packets:
            if kind == _MESSAGES:
                src_values = decompress(content, dtype)
                messages[: len(src_values), block // self.layout.n_bands] = src_values
            elif kind == _ASKED:
                dst_values[block] = [np.frombuffer(content, dtype).copy()]
            elif kind == _RULES:
                rules[block] = from_byte_planes(
                    content, len(content) // _RULE_DTYPE.itemsize, _RULE_DTYPE
                ).ravel()
            else:
                yield _build_packet(block, band, lane, kind, content.to_pybytes())
        for _ in range(self.n_recurring):
            messages = _apply_recurrence(col_slice.pooling, messages, rules, chunks)
        flat_messages = messages.reshape(-1, width)
        for block, edges in chunks.edges(self.to_targets):
            partials = col_slice.pooling.partial(
                edges, flat_messages, *dst_values.pop(block, [])
            )
            yield _build_packet(
                block, band, lane, _PARTIALS, compress(np.asarray(partials, float))
            )

    def _merged(self, lists: pa.Table, packets: pa.Table) -> dict[int, np.ndarray]:
        """Return the block's pooled messages by lane, omitting lanes with no results."""
        ids, positions = _decode_node_lists(lists, self.to_targets)
        lanes = self.lanes
        pooled = {}
        partials_by_lane = defaultdict(dict)
        segments = {}
        for _, band, lane, kind, content in _iter_packets(packets):
            if kind == _POOLED:
                pooled[lane] = np.frombuffer(content).reshape(len(ids), -1)
            elif kind == _PARTIALS:
                partials_by_lane[lane][band] = content
        for lane, partials_by_band in partials_by_lane.items():
            (relation, col_slice), bands = lanes[lane], sorted(partials_by_band)
            if relation not in segments:
                rows = np.concatenate([positions[band, relation] for band in bands])
                segments[relation] = Segments(rows, len(ids))
            partials = [decompress(partials_by_band[band]) for band in bands]
            pooled[lane] = col_slice.pooling.finish(
                segments[relation], np.concatenate(partials)
            )
        return pooled

    def merge(self, lists: pa.Table, packets: pa.Table) -> pa.Table:
        """Merge a block's partial aggregates into one packet per lane."""
        block = lists["block"][0].as_py()
        pooled = self._merged(lists, packets)
        merged = [
            _build_packet(block, 0, lane, _POOLED, values.tobytes())
            for lane, values in pooled.items()
        ]
        return pa.Table.from_batches(merged) if merged else pa.table({})

    def receive(
        self, lists: pa.Table, packets: pa.Table, state: pa.Table | None = None
    ) -> pa.Table:
        """Return a block's updated nodes. If `state` is not given, it is read from the packets."""
        pooled = self._merged(lists, packets)
        by_relation = defaultdict(list)
        if state is None:
            (state_bytes,) = (
                content
                for *_, kind, content in _iter_packets(packets)
                if kind == _COLUMNS
            )
            state = pa.ipc.open_stream(state_bytes).read_all()
        if not len(state):
            return pa.table({})
        for lane, (relation, col_slice) in enumerate(self.lanes):
            values = (
                pooled.pop(lane)
                if lane in pooled
                else np.zeros((len(state), col_slice.pooling.width))
            )
            by_relation[relation].append(values)
        aggregates = [
            np.hstack(by_relation.pop(relation)) for relation in range(self.n_relations)
        ]
        return pa.table(
            {"node_idx": state["node_idx"], **self.update(state, aggregates)}
        )


@dataclass(frozen=True)
class _InputStage:
    """Converts a block's input rows into the sender nodes of the `first` hop."""

    first: _Hop
    prepare: Preparation | None
    with_own: bool

    def _senders(self, lists: pa.Table, nodes: pa.Table) -> pa.Table | None:
        (ids, _), (nodes, vectors) = _decode_node_lists(
            lists, to_targets=False
        ), split_packed_vectors(nodes)
        input_ids = nodes["node_idx"].to_numpy()
        rows = np.flatnonzero(np.isin(input_ids, ids))
        rows = rows[np.argsort(input_ids[rows])]
        if not np.array_equal(input_ids[rows], ids):
            raise ValueError(MISSING_NODE_ERROR)
        if not len(ids):
            return None
        senders = nodes.drop_columns("block")
        if not np.array_equal(input_ids, ids):
            senders = senders.take(rows)
        if vectors is not None:
            senders = attach_packed_vectors(
                senders.combine_chunks(), vectors, _PACKED_VECTOR_WIDTHS
            )
        if self.prepare is None:
            return senders
        return pa.Table.from_batches(
            pa.record_batch({"node_idx": batch["node_idx"], **self.prepare(batch)})
            for batch in senders.to_batches(_PREPARE_BATCH_SIZE)
        )

    def send(self, lists: pa.Table, nodes: pa.Table) -> pa.Table:
        senders = self._senders(lists, nodes)
        return (
            pa.table({})
            if senders is None
            else self.first.send(lists, senders, self.with_own)
        )

    def complete(self, func: Callable, nodes: pa.Table, incoming: pa.Table) -> pa.Table:
        """Apply `func` to the `incoming` node lists and packets, with state recomputed from `nodes`."""
        lists = incoming.filter(incoming["kind"].is_null())
        if (senders := self._senders(lists, nodes)) is None:
            return pa.table({})
        state = self.first.own_columns(lists, senders)
        del senders
        return func(lists, incoming.filter(incoming["kind"].is_valid()), state)


def _receive_and_forward(
    done: _Hop, following: _Hop, lists: pa.Table, *received: pa.Table
) -> pa.Table:
    return following.send(lists, done.receive(lists, *received))


class TiledGraph:
    """A graph partitioned for message passing.

    `message_bytes`, the size of one node's message for one relation, determines the partitioning.
    The `targets` predicate selects the nodes to which an exchange can be restricted; by default
    every node is a target. `input_bytes` is the size of the input used to prepare a node's message.
    If `n_recurring` hops could run without a shuffle, a layout that allows this is preferred.
    """

    def __init__(
        self,
        graph: Graph,
        message_bytes: int,
        targets: Column | None = None,
        input_bytes: int = 0,
        n_recurring: int = 0,
    ):
        self._graph = graph
        self._has_targets = targets is not None
        layout = plan_layout(graph, message_bytes, input_bytes, n_recurring + 1)
        self._bands = BandedGraph(graph, layout, targets)

    @property
    def can_recur(self) -> bool:
        """Whether one task fully aggregates each slice, and so can run the next hop locally."""
        return self._bands.layout.n_bands == 1 and self._graph.n_relations == 1

    def with_features(
        self, nodes: DataFrame, features: DataFrame, embeddings: DataFrame | None = None
    ) -> DataFrame:
        """Attach the text features `x` to `nodes`, for an exchange that prepares messages from them.

        Passing the `embeddings` of one variant also adds `emb`. Missing or invalid vectors are
        zero-filled. Vectors are shuffled to the blocks in compressed form.
        """
        with_block = self._bands.with_block
        valid_features = usable_features(features).withColumnRenamed("feat", "x")
        df = union_packed_vectors(
            with_block(nodes.drop("x")), with_block(valid_features), "x"
        )
        if embeddings is not None:
            df = union_packed_vectors(
                df, with_block(filter_valid_embeddings(embeddings)), "emb"
            )
        return self._bands.deal(df)

    def exchange(
        self,
        nodes: DataFrame,
        pooling: SlicedPooling,
        update: Update,
        schema: str,
        to_targets: bool = False,
    ) -> DataFrame:
        """Pool the incoming messages of every node, or every target, and apply `update`.

        `nodes` has one row per graph node, with node_idx and `message`, a packed vector with one
        equal-sized part per relation. The remaining columns are the node state passed to `update`,
        which returns the columns in `schema`.
        """
        return self.exchanges(nodes, [(pooling, update)], schema, to_targets)

    def exchanges(
        self,
        nodes: DataFrame,
        steps: Sequence[tuple[SlicedPooling, Update]],
        schema: str,
        to_targets: bool = False,
        prepare: Preparation | None = None,
        recompute_state: bool = False,
        recurrence: Recurrence | None = None,
        n_recurring: int = 0,
    ) -> DataFrame:
        """Run several exchanges in sequence, keeping the nodes partitioned by block throughout.

        Every update except the last returns the next `message`. `schema` and `to_targets` apply to
        the last step. With `prepare`, the initial messages and node state are computed within the
        blocks. Set `recompute_state` if that state is wide: it is then recomputed when the partial
        aggregates return instead of being shuffled with them. Wide messages on a large graph are
        processed in waves that free their shuffle files, so disk usage stays at about three copies
        of the messages regardless of the number of steps.

        If `can_recur` is true, `n_recurring` hops of `recurrence` may precede the first step. They
        use that step's pooling and need no shuffle.
        """
        if n_recurring and not self.can_recur:
            raise ValueError("hops can recur only within a single band and relation")
        layout_args = self._bands.layout, self._bands.longest, self._graph.n_relations
        target_flags = [False] * (len(steps) - 1) + [to_targets and self._has_targets]
        hops = [
            _Hop(*layout_args, *step, targets_only)
            for step, targets_only in zip(steps, target_flags)
        ]
        hops[0] = replace(hops[0], recurrence=recurrence, n_recurring=n_recurring)
        table_chain = PackedTableChain()
        wave_bytes = get_wave_bytes(nodes.sparkSession)
        partitioned_df = nodes if "block" in nodes.columns else self._place(nodes)
        input_stage = _InputStage(
            hops[0],
            prepare,
            not recompute_state or self._count_waves(hops[0], wave_bytes) > 1,
        )
        packets = self._with_lists(partitioned_df, input_stage.send, _PACKET_SCHEMA)
        n_planned_hops = planned_bytes = 0
        for hop, next_hop in zip(hops, [*hops[1:], None]):
            n_waves = self._count_waves(hop, wave_bytes)
            # A targets-only hop uses little more disk than materializing its messages would.
            is_over_budget = planned_bytes > wave_bytes and not hop.to_targets
            if n_waves > 1 or is_over_budget or n_planned_hops == HOPS_PER_PLAN:
                (packets,) = table_chain.hand_over([packets])
                n_planned_hops = planned_bytes = 0
            n_planned_hops = n_planned_hops + 1
            planned_bytes = planned_bytes + self._pooled_bytes(hop)
            if n_waves > 1:
                waves = table_chain.hand_over(self._waves(hop, packets, n_waves))
                packets = reduce(DataFrame.union, waves)
            else:
                packets = self._pool(hop, packets)
            func = (
                partial(_receive_and_forward, hop, next_hop)
                if next_hop
                else hop.receive
            )
            output_schema = _PACKET_SCHEMA if next_hop else f"node_idx bigint, {schema}"
            if hop is input_stage.first and not input_stage.with_own:
                packets = self._with_nodes(
                    partitioned_df,
                    packets,
                    partial(input_stage.complete, func),
                    output_schema,
                )
            else:
                packets = self._in_blocks(packets, func, output_schema)
        return packets

    def _pooled_bytes(self, hop: _Hop) -> int:
        return self._graph.n_nodes * hop.n_relations * 8 * hop.pooling.width

    def _count_waves(self, hop: _Hop, wave_bytes: int) -> int:
        total_width = hop.n_relations * hop.pooling.width
        is_narrow = (
            total_width * np.dtype(hop.pooling.dtype).itemsize
            <= _WIDE_MESSAGE_THRESHOLD
        )
        # With a single band, the shuffles are no larger than the copies that waves would store.
        if is_narrow or hop.layout.n_bands == 1:
            return 1
        return min(
            math.ceil(self._pooled_bytes(hop) / wave_bytes), len(hop.lanes), _MAX_WAVES
        )

    def _waves(
        self, hop: _Hop, packets: DataFrame, n_waves: int
    ) -> Iterator[DataFrame]:
        """Yield the node state packets, then the pooled messages for each wave's subset of lanes."""
        is_state = col("kind") == _COLUMNS
        yield packets.where(is_state)
        for wave in range(n_waves):
            partials = self._pool(hop, packets.where(~is_state), wave, n_waves)
            yield self._in_blocks(partials, hop.merge)

    def _pool(
        self, hop: _Hop, packets: DataFrame, wave: int = 0, n_waves: int = 1
    ) -> DataFrame:
        """Compute the partial aggregates for one wave's lanes. Node state packets pass through."""
        n_bands = hop.layout.n_bands
        n_slices = len(hop.slices)
        n_cores = get_default_parallelism(packets.sparkSession) / (
            n_bands * hop.n_relations
        )
        n_replicas = count_replicas(math.ceil(n_slices / n_waves), n_cores)

        def get_task_id(relation: Column, replica: Column) -> Column:
            return ((relation * n_replicas + replica) * n_bands + col("band")).cast(
                "int"
            )

        # Recurring hops update all nodes, even if the final hop is restricted to the targets.
        is_needed = col("to_targets").isin(
            hop.to_targets, hop.to_targets and not hop.n_recurring
        )
        chunks = self._bands.rows.where((col("rel") != NODE_LIST_BAND) & is_needed)
        kind = when(col("to_targets"), _TARGETS_CHUNK).otherwise(_CHUNK)
        task_ids = explode(
            array(*(get_task_id(col("rel"), lit(i)) for i in range(n_replicas)))
        )
        replicated_chunks = chunks.select(
            "block", "band", lit(_ALL_LANES), kind, "edges", task_ids
        )
        lane = col("lane")
        lane_task_id = get_task_id(
            floor_div(lane, n_slices), floor_div(lane % n_slices, n_waves) % n_replicas
        )
        input_df = (
            packets.where(lane % n_waves == wave)
            .withColumn("task", lane_task_id)
            .union(replicated_chunks)
        )
        return (
            repartition_round_robin(
                input_df, "task", hop.n_relations * n_replicas * n_bands
            )
            .sortWithinPartitions("task", "lane")
            .mapInArrow(hop.pool, _PACKET_SCHEMA)
        )

    def _place(self, df: DataFrame) -> DataFrame:
        return self._bands.deal(self._bands.with_block(df))

    def _in_blocks(
        self, df: DataFrame, func: Callable, schema: str = _PACKET_SCHEMA
    ) -> DataFrame:
        """Partition `df` by block and apply `func` to each block's node lists and rows."""
        return self._with_lists(self._bands.deal(df), func, schema)

    def _with_lists(
        self, partitioned_df: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        node_lists = self._bands.group(self._bands.rows.drop("edges"))
        cogrouped = node_lists.cogroup(
            partitioned_df.toDF(*partitioned_df.columns).groupBy("block")
        )
        return cogrouped.applyInArrow(lambda left, right: func(left, right), schema)

    def _with_nodes(
        self, partitioned_df: DataFrame, packets: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        """Apply `func` to each block's input nodes and the union of its node lists and packets."""
        incoming = self._bands.rows.drop("edges").unionByName(
            packets, allowMissingColumns=True
        )
        cogrouped = (
            partitioned_df.toDF(*partitioned_df.columns)
            .groupBy("block")
            .cogroup(self._bands.group(incoming))
        )
        return cogrouped.applyInArrow(lambda left, right: func(left, right), schema)
