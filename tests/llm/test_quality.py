import math
import random
import re
import zlib

import numpy as np
import pytest
import regex
from pyspark.sql.functions import col, lit, struct, when

from nodeprop.llm import queries
from nodeprop.llm.frames import read_table
from nodeprop.llm.logistic import fit_lasso, sigmoid
from nodeprop.llm.quality import (
    CHARACTER_CLASSES,
    fit_quality_rules,
    filter_by_quality,
    quality_score,
    text_statistics,
)
from nodeprop.llm.rule_ensemble import RuleEnsemble
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def reference_statistics(text):
    def ratio(numerator, denominator):
        return numerator / max(denominator, 1)

    def line_share(pattern):
        return ratio(
            sum(bool(re.search(pattern, line, re.ASCII)) for line in lines), len(lines)
        )

    words = split_words(text)
    lines = [line for line in text.split("\n") if line]
    return {
        "n_words": len(words),
        "chars_per_word": ratio(len(text), len(words)),
        "words_per_line": ratio(len(words), len(lines)),
        "distinct_word_share": ratio(len(set(words)), len(words)),
        "vocabulary_growth": ratio(math.log1p(len(set(words))), math.log1p(len(words))),
        "distinct_line_share": ratio(len(set(lines)), len(lines)),
        "ended_line_share": line_share(r"[.!?。]\W?$"),
        "cut_line_share": line_share(r"(\.\.\.|…)$"),
        "bullet_line_share": line_share("^[-*•]"),
    } | {
        name: ratio(len(regex.findall(f"[{char_class}]", text)), len(text))
        for name, char_class in CHARACTER_CLASSES.items()
    }


def test_statistics_match_python_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        '- One, 2!\n\n* two…\n• $3 [x]...\nEnd."\n',
        "Many words.\n" * 200_000,
    ]
    statistics_df = create_documents_df(spark, enumerate(texts)).select(
        "text", text_statistics(col("text"))
    )
    for text, statistics in statistics_df.collect():
        assert statistics.asDict() == pytest.approx(reference_statistics(text or ""))


def test_query_scores_match_python_reference(spark, small_dir):
    docs_df, labels_df = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    rules = fit_quality_rules(docs_df, labels_df.filter(~queries.is_held_out()))
    texts = dict(docs_df.select("doc_id", "text").collect())
    for doc_id, *actual in queries.quality_scores(spark, small_dir).collect():
        statistics = reference_statistics(texts.pop(doc_id) or "")
        matched_rules = [
            rule
            for rule in rules.weights
            if all(condition.holds(statistics) for condition in rule)
        ]
        score = 1 / (
            1 + math.exp(-rules.intercept - sum(map(rules.weights.get, matched_rules)))
        )
        is_held_out = zlib.crc32(str(doc_id).encode()) % 5 == 0
        assert actual == [is_held_out, pytest.approx(score), int(score >= 0.3)]
    assert rules.weights and not texts


def test_compiled_rules_learn_feature_interaction(spark):
    features = np.random.default_rng(15).random((4000, 4))
    labels = ((features[:, 0] > 0.3) & (features[:, 1] <= 0.6)) | (features[:, 2] > 0.9)
    rules = RuleEnsemble.fit(
        dict(zip("abcd", features[:3000].T)), labels[:3000].astype(float)
    )
    held_out_df = spark.createDataFrame(features[3000:].tolist(), list("abcd"))
    scores = np.ravel(held_out_df.select(rules.score(struct(*"abcd"))).collect())
    assert ((scores > 0.5) == labels[3000:]).mean() > 0.98
    assert len(rules.weights) < 30


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(16)
    features = np.column_stack([np.ones(2000, bool), rng.random((2000, 20)) < 0.4])
    labels = rng.random(2000) < sigmoid(2.0 * features[:, 1] - 1.5 * features[:, 2])
    weights = fit_lasso(features, labels, 30)
    gradient = features.T @ (sigmoid(features @ weights) - labels)
    assert np.flatnonzero(weights[1:]).tolist() == [0, 1]
    assert gradient[:3] == pytest.approx([0, -30, 30], abs=0.5)
    assert np.abs(gradient).max() < 30.5


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(17)
    # Deliberately corrupted synthetic texts get label 0.
    rows = [
        (i, random_text(rng, 40) if i % 3 else random_text(rng, 40).upper() + "!!!")
        for i in range(120)
    ]
    edge_case_rows = [*rows[:4], *((None, text) for text in EDGE_CASE_TEXTS)]
    edge_case_labels = [(1, 1), (2, 0), (None, 1), (95, None), (999, 0)]
    labels_df = create_documents_df(
        spark,
        [(i, int(i % 3 > 0)) for i in range(90)] + edge_case_labels,
        LABELS_SCHEMA,
    )
    rules = fit_quality_rules(
        create_documents_df(spark, rows + edge_case_rows), labels_df, max_rows=70
    )

    docs_df = create_documents_df(spark, rows)
    assert collect_sorted_rows(
        filter_by_quality(docs_df, rules, 0.3)
    ) == collect_sorted_rows(docs_df.filter("doc_id % 3 > 0"))
    score_col = quality_score(col("text"), rules)
    scores = dict(
        create_documents_df(spark, edge_case_rows).select("text", score_col).collect()
    )
    assert scores[None] == scores[""]
    assert all(0 <= score <= 1 for score in scores.values())


def test_score_is_one_half_without_training_data(spark):
    rules = fit_quality_rules(
        create_documents_df(spark, []), create_documents_df(spark, [], LABELS_SCHEMA)
    )
    assert spark.range(1).select(quality_score(lit("any"), rules)).first()[0] == 0.5


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels_df = read_table(spark, medium_dir, "labels")
    scored_df = queries.quality_scores(spark, medium_dir)
    held_out_rows = scored_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in held_out_rows]) > 0.95

    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_table(spark, medium_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scored_df)
