import random
from collections import Counter

import numpy as np
import pytest

from nodeprop.llm import queries
from nodeprop.llm.cube import MAX_LANDING_UNITS, run_flight_phase, run_landing_phase
from nodeprop.llm.mixing import apply_mix, cyclic_weights, plan_mix
from tests.helpers import assert_counts_near_expected, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, split_words

SCHEMA = "doc_id long, text string, source string"


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped = [
            name for name, w in uncapped_weights.items() if scale * w > 2 * sizes[name]
        ]
        if not capped:
            return targets | {
                source: scale * w for source, w in uncapped_weights.items()
            }
        for source in capped:
            targets[source] = 2 * sizes[source]
            del uncapped_weights[source]


def make_edge_case_corpus():
    rng = random.Random(6)
    sources = ["hot"] * 4 + [None, "", "Z", "é", "\uffff", "😀"]
    rows = [
        (i, "w " * int(rng.lognormvariate(4, 1)), rng.choice(sources))
        for i in range(1500)
    ]
    rows += [(-i, text, "hot") for i, text in enumerate(EDGE_CASE_TEXTS, 1)]
    return [*rows, *rows[:5], (None, "no id", "Z"), (2000, None, "only empty")]


def test_mix_meets_targets_regardless_of_partitioning(spark, as_if_large):
    rows = make_edge_case_corpus()
    docs = create_documents_df(spark, rows, SCHEMA)
    weights = cyclic_weights(docs, (5, 2, 1))
    input_dfs = docs, docs.repartition(7)
    plan, repartitioned_plan = (
        plan_mix(df, weights, 1.5, 2, group_units=60) for df in input_dfs
    )
    assert collect_sorted_rows(plan) == collect_sorted_rows(repartitioned_plan)

    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    plan_rows = plan.collect()
    assert len(plan_rows) == len(rows)
    for source, target in expected_targets(sizes).items():
        group = [row for row in plan_rows if row.source == source]
        rate = target / max(sizes[source], 1)
        assert {row.source_size for row in group} == {sizes[source]}
        assert [row.target for row in group] == pytest.approx([target] * len(group))
        assert {row.copies for row in group} <= {np.floor(rate), np.ceil(rate)}
        assert sum(row.copies * row.size for row in group) == pytest.approx(
            target, rel=0.02
        )
        assert sum(row.copies for row in group) == pytest.approx(
            rate * len(group), abs=5
        )

    mixed_df = apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns
    expected_counts = Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_excludes_unweighted_sources_and_caps_targets_at_max_epochs(spark):
    docs = create_documents_df(spark, [(1, "a b", "x"), (2, "c", "y")], SCHEMA)
    weights = spark.createDataFrame([("x", 1.0)], "source string, weight double")
    plan = plan_mix(docs, weights, budget=10, max_epochs=3)
    assert collect_sorted_rows(plan.select("doc_id", "target", "copies")) == [
        (1, 6.0, 3),
        (2, 0.0, 0),
    ]


def test_empty_table(spark):
    assert (
        queries.build_standard_mix(create_documents_df(spark, [], SCHEMA)).count() == 0
    )


def test_query_meets_targets_within_tolerance(spark, medium_dir):
    per_source = (
        queries.source_mix(spark, medium_dir).toArrow().to_pandas().groupby("source")
    )
    targets = expected_targets(per_source["size"].sum().to_dict())
    for source, group in per_source:
        assert group["target"].to_numpy() == pytest.approx(targets[source])
        assert abs(group["taken"].sum() - targets[source]) <= group["size"].max() / 2


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(7)
    sizes = np.append(rng.integers(0, 500, 55), [9] * 5)
    probs = rng.uniform(0.05, 0.95, 60)
    trials = np.array([run_flight_phase(probs, sizes, rng) for _ in range(1500)])
    assert trials.sum(axis=1) == pytest.approx(probs.sum())
    assert trials @ sizes == pytest.approx(probs @ sizes)
    assert ((trials > 0) & (trials < 1)).sum(axis=1).max() <= MAX_LANDING_UNITS
    assert_counts_near_expected(
        trials.sum(axis=0), 1500 * probs, 1500 * probs * (1 - probs)
    )
    assert set(run_landing_phase(trials[0], sizes)) == {0, 1}
