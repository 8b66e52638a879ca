"""Score text quality with a sparse rule ensemble over text statistics."""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    greatest,
    left,
    length,
    lit,
    log1p,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
)

from nodeprop.functions.draws import random_bits
from nodeprop.llm.frames import materialize
from nodeprop.llm.rule_ensemble import TrainingConfig, RuleEnsemble
from nodeprop.llm.spans import let
from nodeprop.llm.words import WORD_PATTERN

logger = logging.getLogger(__name__)

# Character classes whose fraction of a text is a feature. None includes lowercase letters or spaces.
CHARACTER_CLASSES = {
    "capital_share": r"\p{Lu}",
    "digit_share": r"\p{N}",
    "stop_share": ".。",
    "comma_share": ",;:，、",
    "exclamation_share": "!?",
    "symbol_share": r"\p{S}#%&*@_/\\{}\[\]",
    "control_share": r"\x00-\x08\x0E-\x1F\x7F-\x9F\uFFFD",
}


def text_statistics(text: Column) -> Column:
    """Return statistics of the full text as a struct of doubles, all 0 for null and empty texts."""
    non_null_text = coalesce(text, lit(""))
    pieces = struct(
        length(non_null_text).alias("n_chars"),
        regexp_extract_all(non_null_text, lit(WORD_PATTERN), 0).alias("words"),
        array_remove(split(non_null_text, "\n"), "").alias("lines"),
        # Remove lowercase letters and spaces so the character counts scan a much shorter string.
        regexp_replace(non_null_text, r"[\p{Ll} ]+", "").alias("rare"),
    )
    return let(pieces, _compute_statistics)


def _compute_statistics(pieces: Column) -> Column:
    def ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def line_fraction(predicate) -> Column:
        return ratio(size(F.filter(lines, predicate)), size(lines))

    n_chars = pieces["n_chars"]
    words = pieces["words"]
    lines = pieces["lines"]
    n_distinct_words = size(array_distinct(words))
    statistics = {
        "n_words": size(words),
        "chars_per_word": ratio(n_chars, size(words)),
        "words_per_line": ratio(size(words), size(lines)),
        "distinct_word_share": ratio(n_distinct_words, size(words)),
        # Herdan's C, which unlike the type-token ratio above is nearly independent of text length.
        "vocabulary_growth": ratio(log1p(n_distinct_words), log1p(size(words))),
        "distinct_line_share": ratio(size(array_distinct(lines)), size(lines)),
        "ended_line_share": line_fraction(
            lambda line: right(line, lit(2)).rlike(r"[.!?。]\W?$")
        ),
        "cut_line_share": line_fraction(
            lambda line: line.endswith("...") | line.endswith("…")
        ),
        "bullet_line_share": line_fraction(
            lambda line: left(line, lit(1)).isin("-", "*", "•")
        ),
    }
    for name, char_class in CHARACTER_CLASSES.items():
        matching_chars = regexp_replace(pieces["rare"], f"[^{char_class}]+", "")
        statistics[name] = ratio(length(matching_chars), n_chars)
    return struct(
        *(value.cast("double").alias(name) for name, value in statistics.items())
    )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    config: TrainingConfig = TrainingConfig(),
) -> RuleEnsemble:
    """Fit a rule ensemble to `labels` (doc_id, quality) on a sample of at most `max_rows` documents.

    Text statistics are the only features. Labels other than 0 and 1, labels with no matching
    document, and documents with conflicting labels are ignored. Duplicate rows count once. If only
    one class is present, every text gets the same score; with no labels, that score is 0.5.
    """
    labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    consistent_labels = labels_by_doc.agg(avg("quality").alias("label")).filter(
        col("label").isin(0, 1)
    )
    sample_key = random_bits("quality", config.seed, "doc_id")
    matched_labels = consistent_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = broadcast(matched_labels.orderBy(sample_key).limit(max_rows))
    examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    features = materialize(
        examples.withColumn("of", text_statistics(col("text"))).drop("text")
    )
    ordered = features.distinct().orderBy(sample_key, "of").limit(max_rows)
    sample = ordered.select("label", "of.*").toArrow()

    statistics = {name: np.asarray(sample[name]) for name in sample.column_names}
    rules = RuleEnsemble.fit(statistics, statistics.pop("label"), config)
    logger.info(
        "log odds of good quality, from %d documents:\n%s", sample.num_rows, rules
    )
    return rules


def quality_score(text: Column, rules: RuleEnsemble) -> Column:
    """Return a SQL expression for the probability of good quality. Null is scored as empty text."""
    return let(text_statistics(text), rules.score)


def filter_by_quality(
    docs: DataFrame, rules: RuleEnsemble, threshold: float
) -> DataFrame:
    """Return the rows whose text scores at least `threshold`, unchanged."""
    return docs.filter(quality_score(col("text"), rules) >= threshold)
