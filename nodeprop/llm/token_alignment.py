"""Align the tokens that two tokenizers, A and B, produce for the same texts.

Alignments transfer labels or logits from one model's tokens to another's, and corpus-wide counts
of linked ids give a mapping between the vocabularies. See `lockstep` for the definitions of links,
steps and groups.

`align_tokens` returns a compact table suitable for persisting. The other functions take it as
input.
"""

from collections.abc import Callable
from copy import copy
from dataclasses import dataclass
from functools import cache, cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    shiftleft,
    struct,
)
from pyspark.sql.types import StructType

from nodeprop.llm.arrays import (
    Batches,
    binary_array,
    list_array,
    list_offsets,
    lengths_to_offsets,
    get_string_buffers,
    rebatch_by_size,
)
from nodeprop.llm.frames import select_id_and_text, materialize
from nodeprop.llm.lockstep import (
    GROUP_BOUNDARY,
    get_linked_token_indices,
    merge_token_boundaries,
)
from nodeprop.llm.spellers import BaseTokenizer

# Maximum number of id pairs whose counts are broadcast, at 17 bytes per pair.
MAX_BROADCAST_PAIRS = 2**21

_BLOCK_BYTES = 2**21
_BLOCK_LINKS = 2**18

_ALIGNMENT_SCHEMA = """
    doc_id long, n_a long, n_b long, n_groups long, n_links long,
    a_ids binary, b_ids binary, steps binary
"""


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. The sums are exact even if the cumulative total overflows."""
    return np.diff(lengths_to_offsets(values)[offsets])


def _tokens_match_text(
    ids: pa.ListArray, tokenizer: BaseTokenizer, texts: pa.Array
) -> np.ndarray:
    """Return a mask of the texts whose concatenated tokens reproduce their bytes exactly."""
    data, byte_offsets = get_string_buffers(tokenizer.token_bytes.take(ids.flatten()))
    decoded = binary_array(byte_offsets[list_offsets(ids)], data)
    return pc.equal(decoded, texts.cast(pa.binary())).to_numpy(zero_copy_only=False)


def _align_block(
    block: pa.RecordBatch, tokenizers: list[BaseTokenizer]
) -> pa.RecordBatch:
    nonempty_rows = np.flatnonzero(pc.binary_length(block["text"]).to_numpy())
    texts = pc.binary_replace_slice(block["text"].take(nonempty_rows), 0, 0, " ")
    encoded = [tokenizer.encode(texts) for tokenizer in tokenizers]
    is_lossless = np.all(
        [_tokens_match_text(*pair, texts) for pair in zip(encoded, tokenizers)], axis=0
    )

    byte_offsets = []
    token_offsets = []
    packed_ids = []
    for id_lists, tokenizer in zip(encoded, tokenizers):
        valid_lists = id_lists.filter(is_lossless)
        token_counts = np.zeros(block.num_rows, np.int64)
        token_counts[nonempty_rows[is_lossless]] = valid_lists.value_lengths()
        ids = valid_lists.flatten().to_numpy()
        id_bytes = 2 if len(tokenizer.token_bytes) <= 2**16 else 4
        byte_offsets.append(
            lengths_to_offsets(pc.binary_length(tokenizer.token_bytes).to_numpy()[ids])
        )
        token_offsets.append(lengths_to_offsets(token_counts))
        packed_ids.append(
            binary_array(id_bytes * token_offsets[-1], ids.astype(f"<u{id_bytes}"))
        )

    steps, link_offsets = merge_token_boundaries(*byte_offsets, *token_offsets)
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_a": np.diff(token_offsets[0]),
            "n_b": np.diff(token_offsets[1]),
            "n_groups": _segment_sums(steps == GROUP_BOUNDARY, link_offsets),
            "n_links": np.diff(link_offsets),
            "a_ids": packed_ids[0],
            "b_ids": packed_ids[1],
            "steps": binary_array(link_offsets, steps),
        }
    )


def align_tokens(docs: DataFrame, a: BaseTokenizer, b: BaseTokenizer) -> DataFrame:
    """Return doc_id, n_a, n_b, n_groups, n_links and the packed alignment for each row of `docs`.

    Both tokenizers encode the full text with a leading space and no truncation. `a_ids` and `b_ids`
    hold little-endian ids of two bytes, or four for larger vocabularies; `steps` has one byte per
    link. A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip
    it. Rows are aligned independently, so null and duplicate doc_ids pass through, and empty input
    returns no rows. Other columns are ignored.
    """
    broadcast_tokenizers = docs.sparkSession.sparkContext.broadcast((a, b))

    def align_partition(batches: Batches) -> Batches:
        tokenizers = [copy(tokenizer) for tokenizer in broadcast_tokenizers.value]
        for block in rebatch_by_size(batches, _BLOCK_BYTES):
            yield _align_block(block, tokenizers)
        # Python workers are reused across tasks, so release whatever the tokenizer copies loaded.
        tokenizers.clear()
        pa.default_memory_pool().release_unused()

    return select_id_and_text(docs).mapInArrow(align_partition, _ALIGNMENT_SCHEMA)


@dataclass(frozen=True)
class _Side:
    """One tokenizer's ids for a block of aligned rows, with the token index of each link."""

    ids: np.ndarray
    offsets: np.ndarray
    linked: np.ndarray

    @classmethod
    def of(cls, block: pa.RecordBatch, name: str, token_indices: np.ndarray) -> "_Side":
        data, _ = get_string_buffers(block[f"{name}_ids"])
        offsets = lengths_to_offsets(block[f"n_{name}"].to_numpy())
        ids = data.view("<u2" if len(data) == 2 * offsets[-1] else "<u4")
        return cls(ids.astype(np.int32), offsets, token_indices)


class _LinkBlock:
    """An unpacked block of aligned rows. The links of row r start at `offsets[r]`."""

    def __init__(self, block: pa.RecordBatch):
        self.steps, self.offsets = get_string_buffers(block["steps"])
        self.a, self.b = map(
            partial(_Side.of, block), "ab", get_linked_token_indices(self.steps)
        )

    @cached_property
    def pairs(self) -> np.ndarray:
        """The (a_id, b_id) pair of each link, packed into one int64 key."""
        return (
            self.a.ids[self.a.linked].astype(np.int64) << 32 | self.b.ids[self.b.linked]
        )


def _with_derived_columns(
    aligned: DataFrame, column_builders: dict[str, Callable[[_LinkBlock], dict]]
) -> DataFrame:
    """Add derived columns, replacing any existing columns with the same names.

    `column_builders` maps a DDL schema string to the function that computes those columns.
    """
    derived_schema = StructType.fromDDL(", ".join(column_builders))
    passthrough_fields = [
        field
        for field in aligned.schema
        if field.name.lower() not in derived_schema.names
    ]

    def add_columns(batches: Batches) -> Batches:
        for block in rebatch_by_size(batches, _BLOCK_LINKS, column="steps"):
            links = _LinkBlock(block)
            columns = {field.name: block[field.name] for field in passthrough_fields}
            for build_columns in column_builders.values():
                columns |= build_columns(links)
            yield pa.record_batch(columns)

    return aligned.mapInArrow(
        add_columns, StructType([*passthrough_fields, *derived_schema])
    )


def with_links(aligned: DataFrame) -> DataFrame:
    """Unpack the ids into arrays and replace `steps` with a `links` column.

    Each link has indices `a` and `b` into the id arrays, and `cut`, which is true if the link ends
    a group.
    """

    def unpack(links: _LinkBlock) -> dict:
        sides = (links.a, links.b)
        link_counts = np.diff(links.offsets)
        token_indices = [
            side.linked - np.repeat(side.offsets[:-1], link_counts) for side in sides
        ]
        fields = [*np.array(token_indices, np.int32), links.steps == GROUP_BOUNDARY]
        link_structs = pa.StructArray.from_arrays(fields, ["a", "b", "cut"])
        a_ids, b_ids = (list_array(side.offsets, side.ids) for side in sides)
        return {
            "a_ids": a_ids,
            "b_ids": b_ids,
            "links": list_array(links.offsets, link_structs),
        }

    links_ddl = "links array<struct<a: int, b: int, cut: boolean>>"
    unpacked_df = _with_derived_columns(
        aligned, {f"a_ids array<int>, b_ids array<int>, {links_ddl}": unpack}
    )
    return unpacked_df.drop("steps")


@cache
def _build_id_string_table(bits: int) -> pa.Array:
    """Build a lookup table of four strings per `bits`-bit id: one per delimiter, then the bare id."""
    return pa.array(
        [
            f"{token_id}{delimiter}"
            for token_id in range(2**bits)
            for delimiter in (*",|;", "")
        ]
    )


def _format_groups(links: _LinkBlock) -> dict:
    boundaries = np.flatnonzero(links.steps == GROUP_BOUNDARY)
    group_ends = (
        np.column_stack([links.a.linked[boundaries], links.b.linked[boundaries]]) + 1
    )
    sizes = np.diff(group_ends, axis=0, prepend=0).ravel()
    is_b_side = np.arange(len(sizes)) % 2 == 1
    is_b_token = np.repeat(is_b_side, sizes)
    offsets = links.a.offsets + links.b.offsets

    lookup_idx = np.empty(offsets[-1], np.int32)
    lookup_idx[~is_b_token], lookup_idx[is_b_token] = 4 * links.a.ids, 4 * links.b.ids
    lookup_idx[np.cumsum(sizes) - 1] += 1 + is_b_side
    lookup_idx[offsets[1:][np.diff(offsets) > 0] - 1] += 1
    bits = max(int(lookup_idx.max(initial=0) // 4).bit_length(), 16)
    data, byte_offsets = get_string_buffers(
        _build_id_string_table(bits).take(lookup_idx)
    )
    return {"groups": binary_array(byte_offsets[offsets], data).view(pa.string())}


def with_groups(aligned: DataFrame) -> DataFrame:
    """Add `groups`, a possibly empty string of each group's ids, e.g. `a1,a2|b1;a3|b2,b3`."""
    return _with_derived_columns(aligned, {"groups string": _format_groups})


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the links for each id pair, returning (a_id, b_id, count, is_best).

    `is_best` marks the pair with the highest count for its b_id. Tied pairs are all marked.
    """

    def count_pairs(batches: Batches) -> Batches:
        for block in rebatch_by_size(batches, 2 * _BLOCK_LINKS, column="steps"):
            pairs, counts = pc.value_counts(_LinkBlock(block).pairs).flatten()
            a_id, b_id = np.divmod(pairs.to_numpy(), 2**32)
            yield pa.record_batch({"a_id": a_id, "b_id": b_id, "count": counts})

    packed_df = aligned.select("n_a", "n_b", "a_ids", "b_ids", "steps")
    partial_counts_df = packed_df.mapInArrow(
        count_pairs, "a_id long, b_id long, count long"
    )
    counts_df = partial_counts_df.groupBy("a_id", "b_id").agg(
        F.sum("count").alias("count")
    )
    # Each window partition has at most one row per id in A's vocabulary.
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return counts_df.withColumn("is_best", col("count") == max_count)


def _collect_top_counts(counts: DataFrame, max_rows: int) -> tuple[pa.Table, bool]:
    """Collect up to `max_rows` of the highest-count rows, and report whether that is all rows."""
    histogram = counts.groupBy(length(F.bin("count"))).count().collect()
    n_pairs, min_count = 0, 0
    for bits, bucket_size in sorted(histogram, reverse=True):
        n_pairs += bucket_size
        if n_pairs > max_rows:
            min_count = 2**bits
            break
    return counts.where(col("count") >= min_count).toArrow(), min_count == 0


def _compute_link_support(links: _LinkBlock, frequent: Broadcast) -> dict:
    pairs, counts, is_best = frequent.value
    # Pairs missing from the broadcast get index -1, which points to a zero sentinel.
    pair_idx = pairs.get_indexer(links.pairs)
    rare_idx = np.flatnonzero(pair_idx < 0)
    return {
        "n_best": _segment_sums(is_best[pair_idx], links.offsets),
        "count_sum": _segment_sums(counts[pair_idx], links.offsets),
        "_rare": list_array(
            np.searchsorted(rare_idx, links.offsets), links.pairs[rare_idx]
        ),
    }


def with_link_support(
    aligned: DataFrame,
    counts: DataFrame,
    broadcast_pairs: int = MAX_BROADCAST_PAIRS,
    add_groups: bool = False,
) -> DataFrame:
    """Add `n_best` and `count_sum` by looking up each link's id pair in `counts`.

    `n_best` is the number of links whose pair has `is_best` set, and `count_sum` is the sum of the
    pair counts over all links. `counts` comes from `count_links`; missing pairs contribute zero.
    The most frequent pairs are broadcast, so only links with rarer pairs are shuffled and the join
    has no hot keys. `add_groups` applies `with_groups` in the same pass, using a single Python
    worker per task.
    """
    pair_key = (shiftleft("a_id", 32) + col("b_id")).alias("pair")
    counts = materialize(counts.select(pair_key, "count", "is_best"))
    top_counts, is_complete = _collect_top_counts(counts, broadcast_pairs)
    lookup_arrays = (
        np.append(top_counts[name].to_numpy(), False) for name in ("count", "is_best")
    )
    frequent = aligned.sparkSession.sparkContext.broadcast(
        (pd.Index(top_counts["pair"]), *lookup_arrays)
    )
    support_ddl = "n_best long, count_sum long, _rare array<long>"
    group_builders = {"groups string": _format_groups} if add_groups else {}
    support_df = _with_derived_columns(
        aligned,
        {
            support_ddl: partial(_compute_link_support, frequent=frequent),
            **group_builders,
        },
    )
    if is_complete:
        return support_df.drop("_rare")

    indexed_df = materialize(
        support_df.withColumn("_row", monotonically_increasing_id())
    )
    rare_links_df = indexed_df.select("_row", explode("_rare").alias("pair")).join(
        counts, "pair"
    )
    agg_exprs = count_if("is_best").alias("n_best"), F.sum("count").alias("count_sum")
    rare_support_df = rare_links_df.groupBy("_row").agg(
        struct(*agg_exprs).alias("_rest")
    )
    totals = {
        name: col(name) + coalesce(col("_rest")[name], lit(0))
        for name in ("n_best", "count_sum")
    }
    return (
        indexed_df.join(rare_support_df, "_row", "left")
        .withColumns(totals)
        .drop("_row", "_rare", "_rest")
    )
