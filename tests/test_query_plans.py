"""Test predicate pushdown, column pruning, and shuffle avoidance in iterative joins."""

import re

from nodeprop.operators.features import with_embeddings
from nodeprop.plans import graph, monitoring
from nodeprop.session import settings
from nodeprop.sources.stores import embedding_store
from nodeprop.sources.tables import Tables


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_early_stopping_reads_only_validation_rows(spark, small_dir, capsys):
    plan = get_query_plan(monitoring.early_stop_on_accuracy(spark, small_dir), capsys)
    assert (
        "EqualTo(phase,val), GreaterThanOrEqual(epoch,10)" in plan
        and "logged_at" not in plan
    )


def test_small_walk_graph_prunes_columns_and_avoids_shuffle(spark, small_dir, capsys):
    plan = get_query_plan(graph.walk_graph(spark, small_dir), capsys)
    assert "label" not in plan and "hashpartitioning" not in plan


def test_variant_filter_is_pushed_down(spark, small_dir, tmp_path, capsys):
    tables = Tables(spark, small_dir)
    store = embedding_store(spark, tmp_path)
    plan = get_query_plan(
        with_embeddings(tables.papers, tables.embeddings, ["walk_2"]), capsys
    )
    assert "EqualTo(variant,walk_2)" in plan and "Broadcast" not in plan

    store.replace_partitions(tables.embeddings)
    assert "PartitionFilters" in get_query_plan(store.select("walk_2"), capsys)


def count_shuffle_free_scans(df) -> int:
    """Assert that no scan has bucketing disabled and return the number of bucketed scans."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: false" not in plan
    return len(re.findall("Bucketed: true", plan))
