import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from nodeprop.llm.frames import materialize
from nodeprop.llm.manifest import (
    FIELDS,
    TreeShape,
    audit_copy,
    build_manifest,
    verify_documents,
)
from nodeprop.llm.witnesses import WitnessTree
from nodeprop.session import settings
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
INTERNAL_COLUMN_NAMES = (
    "tree position n_nodes digest leaf root witness range shift change".split()
)


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf_of(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_merkle_tree(nodes, arity):
    """Return the Merkle root and each leaf's witness: its (left, right) siblings per level."""
    witnesses, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for witness, pos in zip(witnesses, positions):
            group, offset = groups[pos // arity], pos % arity
            witness.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, positions = [digest(*group) for group in groups], [
            pos // arity for pos in positions
        ]
    return nodes[0], witnesses


def brute_force_manifest(rows, arity=16):
    def sort_key(row):
        doc_id, source = row[:2]
        source_key = source is not None, (source or "").encode()
        return *source_key, doc_id is not None, doc_id or 0, leaf_of(row)

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), key=lambda r: r[1])
    ]
    trees = [build_merkle_tree(list(map(leaf_of, group)), arity) for group in groups]
    root, source_witnesses = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        (*row[:2], leaf_of(row), subroot, root, witness + source_witness)
        for group, (subroot, leaf_witnesses), source_witness in zip(
            groups, trees, source_witnesses
        )
        for row, witness in zip(group, leaf_witnesses)
    ]


def create_corpus_df(spark, rows):
    return create_documents_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(INTERNAL_COLUMN_NAMES, lit(1))
    )


def assert_manifest_matches(manifest, rows, arity):
    actual = [
        (*row[:-1], [tuple(level) for level in row.witness])
        for row in manifest.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_manifest(rows, arity), key=repr
    )


def make_source_rows(sizes: dict) -> list[tuple]:
    sources = [source for source, size in sizes.items() for _ in range(size)]
    ids = random.Random(1).sample(range(-(10**5), 10**5), len(sources))
    return [
        (doc_id, source, "en", 1, f"text {doc_id}")
        for doc_id, source in zip(ids, sources)
    ]


def test_edge_case_rows_with_multiple_block_levels(spark, as_if_large):
    # The last two sources sort differently in UTF-8 and UTF-16.
    sizes = {
        None: 10,
        "": 1,
        "a": 3,
        "B": 9,
        "hot": 82,
        "full": 81,
        "\uffff": 2,
        "😀": 4,
    }
    rows = make_source_rows(sizes | {f"small{i}": 1 for i in range(4)})
    rows += [(7, "odd", None, None, text) for text in [*EDGE_CASE_TEXTS, "é" * 2**21]]
    rows += [rows[0], rows[0], (None, "odd", "", 0, "-"), (None,) * 5]
    assert_manifest_matches(
        build_manifest(create_corpus_df(spark, rows), shape=TreeShape(3, 2)), rows, 3
    )


def test_large_source_is_split_across_partitions(spark):
    rows = make_source_rows({"hot": 3 * 4096 + 1, "run": 16, "over": 17, "square": 256})
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        manifest = materialize(
            build_manifest(create_corpus_df(spark, rows)).select(
                "*", spark_partition_id()
            )
        )
    partition_id_col = manifest.columns[-1]
    assert_manifest_matches(manifest.drop(partition_id_col), rows, 16)
    assert (
        manifest.filter("source = 'hot'").select(partition_id_col).distinct().count()
        > 1
    )


def test_empty_and_single_row_inputs(spark):
    assert (
        audit_copy(create_corpus_df(spark, []), create_corpus_df(spark, [])).count()
        == 0
    )
    row = (1, None, "en", 2, "hi")
    leaf = digest("1:1-2:en1:22:hi")
    assert build_manifest(create_corpus_df(spark, [row])).collect() == [
        (1, None, leaf, leaf, leaf, [])
    ]


def test_changed_and_missing_documents_fail_verification(spark, as_if_large):
    rows = [(doc_id, f"s{doc_id % 2}", "en", 1, "Text") for doc_id in range(40)]
    rows += [(39, "s1", "en", 1, "twin"), (None, "s0", "en", 1, None), *[rows[20]] * 70]
    # Simulate a case change, a nulled value, a different source, a missing row and an extra row.
    changed = [
        (0, "s0", "en", 1, "text"),
        (1, "s1", None, 1, "Text"),
        (2, "s1", "en", 1, "Text"),
    ]
    docs = create_corpus_df(spark, rows)
    copy = create_corpus_df(spark, [*changed, *rows[4:], (99, "s0", "en", 1, "")])
    results = verify_documents(copy, materialize(build_manifest(docs))).collect()
    failed = {row.doc_id: row.present_leaf for row in results if not row.verified}
    assert len(results) == len(rows)
    assert failed == {row[0]: leaf_of(row) for row in changed} | {3: None}
    assert collect_sorted_rows(audit_copy(docs, copy)) == sorted(
        map(tuple, results), key=repr
    )


def test_later_appends_extend_earlier_witnesses():
    tree = WitnessTree(2)
    first = tree.append("a")
    assert first.witness() == []
    tree.append("b")
    third = tree.append("c")
    assert first.witness() == [("", "b")]
    assert tree.close(2) == digest(digest("ab"), digest("c"))
    assert first.witness() == [("", "b"), ("", digest("c"))]
    assert third.witness() == [("", ""), (digest("ab"), "")]


def test_fields_match_schema_and_invalid_arity_raises():
    assert list(FIELDS) == [column.split()[0] for column in SCHEMA.split(", ")]
    with pytest.raises(ValueError):
        TreeShape(arity=1)
