"""Build and verify a Merkle manifest: one root for a corpus and an inclusion proof for each row.

Digests are lowercase hex SHA-256 strings and are hashed in that form. Each source's leaves are
sorted by doc_id and hashed in groups of `arity` up to the source's *subroot*. The subroots are
sorted by source (null first, then bytewise) and hashed the same way up to the *root*.

Each tree is partitioned into aligned *blocks* of bounded size. A task appends a block's nodes to a
`WitnessTree`, and the block roots become the nodes of the next tier. Witnesses (inclusion proofs)
are much larger than leaves, so per-row witnesses are never shuffled: a bottom-up pass emits only
block roots, and a top-down pass rebuilds each block once the witness of its root is known.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from nodeprop.functions.integers import floor_div
from nodeprop.llm.frames import materialize
from nodeprop.llm.witnesses import Subtree, WitnessTree
from nodeprop.operators.skew import skew_join

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_MANIFEST_COLUMNS = "doc_id", "source", "leaf", "subroot", "root", "witness"
_NODE_SCHEMA = "tree string, position long, n_nodes long, digest string"
_NODE_COLUMNS = _NODE_SCHEMA.split()[::2]
_WITNESS_TYPE = "array<struct<left: string, right: string>>"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return a row's digest. Each field is encoded as `<byte length>:<text>`, or `-` if null."""

    def encode_field(name: str) -> Column:
        text = col(name).cast("string")
        n_bytes = octet_length(text).cast("string")
        return coalesce(concat(n_bytes, lit(":"), text), lit("-"))

    return sha2(concat(*map(encode_field, fields)), 256)


def compute_root_from_witness(leaf: Column, witness: Column) -> Column:
    """Recompute the Merkle root from a leaf and its witness."""
    return aggregate(
        witness,
        leaf,
        lambda node, siblings: sha2(
            concat(siblings["left"], node, siblings["right"]), 256
        ),
    )


def concat_sibling_digests(witness: Column) -> Column:
    """Concatenate all digests in a witness, level by level and from left to right."""
    return array_join(
        transform(
            witness, lambda siblings: concat(siblings["left"], siblings["right"])
        ),
        "",
    )


@dataclass(frozen=True)
class TreeShape:
    """Tree fan-out (`arity`) and levels per block (`block_height`, which does not affect digests)."""

    arity: int = 16
    block_height: int = 3

    def __post_init__(self):
        if self.arity < 2 or self.block_height < 1:
            raise ValueError(
                "a tree needs runs of two nodes and blocks of one level at least"
            )

    @property
    def block_size(self) -> int:
        return self.arity**self.block_height

    def count_blocks(self, n_nodes: int) -> int:
        return -(-n_nodes // self.block_size)

    def append_block(self, nodes: pa.Table) -> tuple[list[Subtree], str]:
        """Return the subtrees and root for a block's sorted nodes. Small trees use fewer levels."""
        n_nodes = nodes["n_nodes"][0].as_py()
        tree = WitnessTree(self.arity)
        subtrees = [tree.append(digest) for digest in nodes["digest"].to_pylist()]
        height = sum(self.arity**level < n_nodes for level in range(self.block_height))
        return subtrees, tree.close(height)


def _with_witnesses(
    nodes: DataFrame,
    max_tree_size: int,
    shape: TreeShape,
    annotate_roots: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add a `witness` column to the nodes of trees with at most `max_tree_size` nodes each.

    `annotate_roots` receives the root node of each tree. It must add a witness, which is appended
    to those of the root's descendants. Any other columns it adds are propagated to them unchanged.
    """

    def compute_block_root(block: pa.Table) -> pa.Table:
        _, digest = shape.append_block(block.sort_by("position"))
        n_blocks = shape.count_blocks(block["n_nodes"][0].as_py())
        return pa.table(
            [block["tree"][:1], block["block"][:1], [n_blocks], [digest]], _NODE_COLUMNS
        )

    blocks = nodes.withColumn("block", floor_div(col("position"), shape.block_size))
    projected = blocks.select(*_NODE_COLUMNS, "block")
    roots = materialize(
        projected.groupBy("tree", "block").applyInArrow(
            compute_block_root, _NODE_SCHEMA
        )
    )
    if max_tree_size > shape.block_size:
        annotated_roots = _with_witnesses(
            roots, shape.count_blocks(max_tree_size), shape, annotate_roots
        )
    else:
        annotated_roots = annotate_roots(roots)
    inherited_schema = annotated_roots.drop(*_NODE_COLUMNS).schema

    def add_block_witnesses(block: pa.Table, root: pa.Table) -> pa.Table:
        block = block.sort_by("position").drop_columns("block")
        subtrees, _ = shape.append_block(block)
        root_witness = [
            tuple(siblings.values()) for siblings in root["witness"][0].as_py()
        ]
        witnesses = pa.array(
            [subtree.witness() + root_witness for subtree in subtrees],
            root["witness"].type,
        )
        for name in inherited_schema.names:
            column = (
                witnesses if name == "witness" else pa.repeat(root[name][0], len(block))
            )
            block = block.append_column(name, column)
        return block

    roots_by_block = annotated_roots.withColumnRenamed("position", "block").groupBy(
        "tree", "block"
    )
    schema = StructType([*nodes.schema, *inherited_schema]).toNullable()
    return (
        blocks.groupBy("tree", "block")
        .cogroup(roots_by_block)
        .applyInArrow(add_block_witnesses, schema)
    )


def _add_tree_positions(df: DataFrame, order_by: list[str]) -> tuple[DataFrame, int]:
    """Add `position` (by `order_by`) and `n_nodes` per `tree`, and return the maximum tree size.

    Range partitioning spreads a large tree across partitions and supports any number of trees.
    """
    partitioned = df.repartitionByRange("tree", *order_by).sortWithinPartitions(
        "tree", *order_by
    )
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    position_cols = {
        "range": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    ranked = materialize(partitioned.withColumns(position_cols))

    n_rows = count("*")
    min_position = F.min("position")
    tree_window = Window.partitionBy("tree")
    offset = F.sum(n_rows).over(tree_window.orderBy("range")) - n_rows - min_position
    by_partition = ranked.groupBy("tree", "range")
    offsets = materialize(
        by_partition.agg(
            offset.alias("shift"), F.sum(n_rows).over(tree_window).alias("n_nodes")
        )
    )
    (max_tree_size,) = offsets.agg(F.max("n_nodes")).first()
    position = col("position") + col("shift")
    numbered = ranked.join(offsets, ["tree", "range"]).withColumn("position", position)
    return numbered.drop("range", "shift"), max_tree_size or 0


def _compute_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    source = col("source").cast("string")
    return materialize(docs.select("doc_id", source, leaf_digest(fields).alias("leaf")))


def _build_manifest_from_leaves(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    def annotate_root(root: DataFrame) -> DataFrame:
        return root.withColumns(
            {"root": col("digest"), "witness": array().cast(_WITNESS_TYPE)}
        )

    def annotate_subroots(source_roots: DataFrame) -> DataFrame:
        subroots = source_roots.select(
            lit("").alias("tree"), col("tree").alias("below"), "digest"
        )
        annotated = _with_witnesses(
            *_add_tree_positions(subroots, ["below"]), shape, annotate_root
        )
        key_cols = col("below").alias("tree"), lit(0).cast("long").alias("position")
        return annotated.select(
            *key_cols, col("digest").alias("subroot"), "root", "witness"
        )

    tree_key = coalesce(concat(lit("+"), "source"), lit(""))
    nodes = leaves.withColumn("tree", tree_key).withColumnRenamed("leaf", "digest")
    annotated_leaves = _with_witnesses(
        *_add_tree_positions(nodes, ["doc_id", "digest"]), shape, annotate_subroots
    )
    manifest = annotated_leaves.withColumnRenamed("digest", "leaf")
    return manifest.select(*leaves.columns, "subroot", "root", "witness")


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, shape: TreeShape = TreeShape()
) -> DataFrame:
    """Return doc_id, source, leaf, subroot, root and witness for each row of `docs`.

    A witness has one entry per level, holding the sibling digests to the `left` and `right`. Each
    leaf hashes the row's `fields` in full, and null hashes differently from an empty string. Null
    doc_ids sort first, and duplicate doc_ids are ordered by leaf digest. A source's only leaf is
    also its subroot, and a single subroot is also the root. Empty input returns no rows. Other
    columns are ignored.
    """
    return _build_manifest_from_leaves(_compute_leaves(docs, fields), shape)


def _with_current_leaf(expected: DataFrame, current: DataFrame) -> DataFrame:
    """Add `present_leaf`: the expected leaf if still present, else its doc_id's minimum current leaf.

    Only the missing leaves are joined back to the full rows.
    """
    expected_leaves = expected.select("doc_id", "leaf").distinct()
    missing = expected_leaves.join(
        current.select("leaf").distinct(), "leaf", "left_anti"
    )
    replacements = current.groupBy("doc_id").agg(F.min("leaf").alias("successor"))
    changes = missing.join(replacements, "doc_id", "left").select(
        "leaf", struct("successor")
    )
    joined = skew_join(
        expected,
        materialize(changes.toDF("leaf", "change")),
        ["leaf"],
        "left",
        expected,
    )
    current_leaf = when(col("change").isNull(), col("leaf")).otherwise(
        col("change.successor")
    )
    return joined.select(*expected.columns, current_leaf.alias("present_leaf"))


def _with_verification_result(df: DataFrame) -> DataFrame:
    computed_root = compute_root_from_witness(
        col("present_leaf"), col("witness")
    ).alias("folded_root")
    result = df.select(*_MANIFEST_COLUMNS, "present_leaf", computed_root)
    return result.withColumn("verified", col("folded_root").eqNullSafe(col("root")))


def verify_documents(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Verify `docs` against a stored manifest.

    Returns the manifest rows with present_leaf, folded_root and verified added. A document is
    verified if the root recomputed from its current leaf and stored witness equals the stored root.
    Missing documents get nulls and fail verification. Documents not in the manifest are omitted.
    """
    return _with_verification_result(
        _with_current_leaf(
            manifest.select(*_MANIFEST_COLUMNS), _compute_leaves(docs, fields)
        )
    )


def audit_copy(
    docs: DataFrame,
    copy: DataFrame,
    fields: Sequence[str] = FIELDS,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Compute `verify_documents(copy, build_manifest(docs))` without storing or shuffling witnesses."""
    paired_leaves = _with_current_leaf(
        _compute_leaves(docs, fields), _compute_leaves(copy, fields)
    )
    return _with_verification_result(_build_manifest_from_leaves(paired_leaves, shape))
