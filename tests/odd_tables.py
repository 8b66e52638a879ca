"""A small synthetic test dataset that covers edge cases.

IDs are sparse and include negative values and values above 2**53. The citations are skewed: most
papers cite one hub, and a third of all rows are duplicates of a single citation. Features and
edges correlate with the class label so that models can learn to predict it.
"""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from nodeprop.domain import VARIANTS
from nodeprop.models.architectures import NETWORKS
from nodeprop.sources.checkpoints import weights_to_table
from nodeprop.sources.tables import SCHEMAS

N_PAPERS = 560
N_ISOLATED = 20
CLASSES = [0, 1, 7, 22]
START = datetime(2024, 3, 20, tzinfo=UTC)

RUN_NAMES = ["sage_a", "Sage_A", "a b/c=d ü", "", " 007 ", "two\nlines"]
EDGE_CASE_IDS = [
    *(
        "NA",
        "null",
        "007",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash\\",
        "#hash",
    ),
    *(
        "line\nbreak",
        "carriage\rreturn",
        "both\r\nkinds",
        "\ttab",
        " ",
        "稿",
        "é",
        "é",
    ),
    *("\\N", "﻿marked", "😀", "long" * 2000),
]

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
    "array<int>": pa.list_(pa.int32()),
}


def write_rows(
    output_dir: Path, table_name: str, rows: list[tuple], filename: str | None = None
) -> None:
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, _TYPES[dtype]) for column, dtype in columns])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(
        table, output_dir / (filename or f"{table_name}.parquet"), row_group_size=500
    )


def random_weights(network, seed: int) -> dict[str, np.ndarray]:
    """Generate random weights, including non-trivial bias and normalization parameters."""
    rng = np.random.default_rng(seed)
    weights = {}
    for tensor, shape in network.shapes().items():
        if tensor.endswith((".var", ".scale")):
            weights[tensor] = rng.uniform(0.5, 1.5, shape)
        else:
            weights[tensor] = rng.normal(0, 1 / math.sqrt(shape[-1]), shape)
    return weights


def _invalid_vectors(width: int) -> list:
    non_finite = [
        [0.5] * (width - 1) + [value] for value in (None, math.nan, math.inf, -math.inf)
    ]
    return [
        None,
        [],
        [0.5] * (width - 1),
        [0.5] * (width + 1),
        [None] * width,
        *non_finite,
    ]


def _make_papers(rng, ids, labels) -> list[tuple]:
    splits = rng.choice(
        ["train", "val", "test", None], len(ids), p=[0.55, 0.17, 0.18, 0.1]
    )
    rows = list(zip(ids, labels, splits))
    edge_cases = [
        (None, "train"),
        (-1, "train"),
        (23, "val"),
        (None, "val"),
        (None, "test"),
    ]
    edge_cases += [(1, "Train"), (7, "val "), (0, "")]
    rows[1 : 1 + len(edge_cases)] = [
        (node, *fields) for node, fields in zip(ids[1:], edge_cases)
    ]
    rows[0] = ids[0], labels[0], "train"
    return rows


def _make_citations(rng, ids, labels, orphan_ids) -> list[tuple]:
    linked_ids, hub = ids[:-N_ISOLATED], ids[0]
    rows = [(node, hub) for node in linked_ids[60:]] + [
        (ids[9], node) for node in linked_ids[200:300]
    ]
    for node, label in zip(linked_ids[1:], labels[1:]):
        same_class_ids = [
            dst
            for dst, dst_label in zip(linked_ids[1:], labels[1:])
            if dst_label == label
        ]
        rows += [
            (node, same_class_ids[i])
            for i in rng.integers(len(same_class_ids), size=rng.integers(5))
        ]
    rows += [(node, node) for node in linked_ids[::25]] + [
        (dst, src) for src, dst in rows[-200::9]
    ]
    rows += [(ids[-1], ids[-1]), (None, hub), (hub, None), (None, None), (None, None)]
    rows += [
        (orphan_ids[0], hub),
        (ids[3], orphan_ids[1]),
        (ids[3], orphan_ids[1]),
        (orphan_ids[0],) * 2,
    ]
    rows += [(ids[70], hub)] * (len(rows) // 2)
    return [rows[i] for i in rng.permutation(len(rows))]


def _make_features(rng, ids, labels, orphan_ids) -> list[tuple]:
    x = rng.normal(size=(23, 300))[labels] * 0.3 + rng.normal(size=(len(ids), 300))
    x *= rng.uniform(0.2, 1, 300)
    x[:, 1], x[:, 2], x[:, 3] = 0.1, 0, x[:, 3] + 50
    x[41] = x[40]
    vectors = x.tolist()
    vectors[20:29] = _invalid_vectors(300)
    return [*zip(ids[:100] + orphan_ids, vectors), *zip(ids[110:], vectors[110:])]


def _make_embeddings(rng, ids, orphan_ids) -> list[tuple]:
    rows = []
    for i, variant in enumerate([*VARIANTS, "Walk_1"]):
        nodes = (ids + orphan_ids)[10 :: i + 1]
        vectors = _invalid_vectors(64) + rng.normal(size=(len(nodes), 64)).tolist()
        rows += [(node, variant, vector) for node, vector in zip(nodes, vectors)]
    return rows


def _make_paper_ids(papers, orphan_ids) -> list[tuple]:
    test_ids = [node for node, _, split in papers if split == "test"]
    rows = [(node, f"p{i}") for i, (node, _, _) in enumerate(papers[30:])]
    rows += [
        *zip(test_ids[5:], EDGE_CASE_IDS),
        *((node, "NA") for node in test_ids[::3]),
    ]
    rows += [(test_ids[-1], f"alias {i}") for i in range(200)]
    rows += [
        (test_ids[0], ""),
        (test_ids[1], None),
        (None, "p0"),
        (None, None),
        (orphan_ids[0], "gone"),
    ]
    return rows + rows[::7]


def _make_run_logits(rng, nodes) -> list[tuple]:
    rows = []
    for run_idx, run in enumerate(RUN_NAMES):
        for i, node in enumerate(nodes[:: run_idx + 1]):
            scale = 2000 if i % 11 == 0 else 1
            for day in range(0, 40, 20 if i % 4 == 0 else 40):
                logits = rng.normal(size=23).round() * scale
                rows.append((node, run, logits.tolist(), START + timedelta(days=day)))
        latest_ts = START + timedelta(days=60)
        rows += [
            (node, run, logits, latest_ts)
            for node, logits in zip(nodes[::5], _invalid_vectors(23))
        ]
    rows += rows[::10]
    return [rows[i] for i in rng.permutation(len(rows))]


def _make_batch_log(rng) -> list[tuple]:
    rows = [
        (-1, "train", 0, step, rng.random(), 3, 8, START)
        for step in range(300)
        if step != 20
    ]
    for run in range(8):
        for epoch in rng.choice(50, 44, replace=False).tolist():
            for phase, n_steps in (("train", 12), ("val", 2 * (run > 0)), ("Val", 1)):
                for step in range(n_steps):
                    invalid_loss = rng.choice([None, math.nan, math.inf])
                    loss = (
                        invalid_loss if rng.random() < 0.2 else rng.integers(1, 6) / 4
                    )
                    n_correct = (
                        None if rng.random() < 0.2 else int(rng.integers(3 + run))
                    )
                    rows.append(
                        (2**40 + run, phase, epoch, step, loss, n_correct, 10, START)
                    )
    rows += rows[::13]
    return [rows[i] for i in rng.permutation(len(rows))]


def write_edge_case_tables(output_dir: Path) -> str:
    rng = np.random.default_rng(7)
    ids = [2**62 + 1, 2**62 + 2, -(2**63), 2**63 - 1, 0, -1]
    ids += rng.integers(-(2**62), 2**62, N_PAPERS - len(ids)).tolist()
    orphan_ids = [2**62 + 3, 5]
    labels = rng.choice(CLASSES, N_PAPERS).tolist()
    papers = _make_papers(rng, ids, labels)
    paper_ids = _make_paper_ids(papers, orphan_ids)
    submission_ids = (
        [paper_id for _, paper_id in paper_ids[::2]]
        + EDGE_CASE_IDS[::2]
        + ["P1", "p3 ", "", None]
    )
    tables = {
        "papers": papers,
        "citations": _make_citations(rng, ids, labels, orphan_ids),
        "paper_features": _make_features(rng, ids, labels, orphan_ids),
        "paper_embeddings": _make_embeddings(rng, ids, orphan_ids),
        "paper_ids": paper_ids,
        "submission_template": [(paper_id, "A") for paper_id in submission_ids],
        "run_logits": _make_run_logits(rng, ids + orphan_ids),
        "batch_log": _make_batch_log(rng),
    }
    for table_name, rows in tables.items():
        write_rows(output_dir, table_name, rows)
    weight_tables = [
        weights_to_table(network, random_weights(network, 3))
        for network in NETWORKS.values()
    ]
    pq.write_table(pa.concat_tables(weight_tables), output_dir / "model_params.parquet")
    return str(output_dir)
