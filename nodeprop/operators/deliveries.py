"""Shuffle float vectors to their nodes' blocks as compressed batches.

A row-level join would shuffle and sort the vectors at several times their stored size. Instead, the
task that reads them packs them into a few compressed batches per block, which are aligned with the
block's nodes after the shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from nodeprop.functions.matrices import (
    compress,
    decompress,
    list_array_to_matrix,
    matrix_to_list_array,
)
from nodeprop.operators.bands import MISSING_NODE_ERROR
from nodeprop.session import task_bytes

# Fraction of a task's memory budget used to buffer rows before packing them.
_BUFFER_FRACTION = 1 / 8


def _split_by_block(batches: list[pa.RecordBatch], schema: pa.Schema) -> pa.RecordBatch:
    blocks, ids, vectors = pa.Table.from_batches(batches).columns
    blocks, ids, vectors = (
        blocks.to_numpy(),
        ids.to_numpy(),
        list_array_to_matrix(vectors, np.float32),
    )
    order = np.argsort(blocks, kind="stable")
    block_ids, offsets = np.unique(blocks[order], return_index=True)
    groups = np.split(order, offsets[1:])
    payloads = (
        [compress(matrix[rows]) for rows in groups]
        for matrix in (ids[:, None], vectors)
    )
    return pa.record_batch([block_ids, *payloads], schema=schema)


def _pack_vectors(
    column: str, most_bytes: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"block": pa.int32(), "_ids": pa.binary(), column: pa.binary()})
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= most_bytes:
            yield _split_by_block(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _split_by_block(buffer, schema)


def union_packed_vectors(
    nodes: DataFrame, vectors: DataFrame, vector_col: str
) -> DataFrame:
    """Pack the `vector_col` column of `vectors` by block and union the packed rows with `nodes`.

    Both DataFrames need a `block` column. The vectors must have equal lengths and contain no nulls.
    """
    column = f"_vectors_{vector_col}"
    pack = partial(
        _pack_vectors, column, _BUFFER_FRACTION * task_bytes(nodes.sparkSession)
    )
    valid_vectors = vectors.where("node_idx IS NOT NULL").select(
        "block", "node_idx", vector_col
    )
    packed = valid_vectors.mapInArrow(pack, f"block int, _ids binary, {column} binary")
    return nodes.unionByName(packed, allowMissingColumns=True)


def split_packed_vectors(table: pa.Table) -> tuple[pa.Table, pa.Table | None]:
    """Split a block's `table` into node rows and packed vector rows.

    The packed rows are None unless `union_packed_vectors` was applied.
    """
    if "_ids" not in table.column_names:
        return table, None
    packed_cols = [
        "_ids",
        *(name for name in table.column_names if name.startswith("_vectors_")),
    ]
    nodes = table.drop_columns(packed_cols).filter(table["_ids"].is_null())
    return nodes, table.select(packed_cols).filter(table["_ids"].is_valid())


def attach_packed_vectors(
    nodes: pa.Table, packed: pa.Table, widths: dict[str, int]
) -> pa.Table:
    """Unpack a block's `packed` vectors into columns of `nodes`, zero-filling missing vectors."""
    index = pd.Index(nodes["node_idx"].to_numpy())
    for name, width in widths.items():
        if f"_vectors_{name}" not in packed.column_names:
            continue
        matrix = np.zeros((len(nodes), width), np.float32)
        n_matches = np.zeros(len(nodes), np.int64)
        for ids, vectors in zip(packed["_ids"], packed[f"_vectors_{name}"]):
            if vectors.is_valid:
                rows = index.get_indexer(decompress(ids.as_buffer(), np.int64).ravel())
                is_matched = rows >= 0
                matrix[rows[is_matched]] = decompress(vectors.as_buffer(), np.float32)[
                    is_matched
                ]
                np.add.at(n_matches, rows[is_matched], 1)
        if (n_matches > 1).any():
            raise ValueError(MISSING_NODE_ERROR)
        nodes = nodes.append_column(name, matrix_to_list_array(matrix))
    return nodes
