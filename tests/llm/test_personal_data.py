"""All names, addresses and numbers in this module are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest

from nodeprop.llm import gazetteer, queries
from nodeprop.llm.frames import read_table
from nodeprop.llm.gazetteer import build_gazetteer, learn_given_names
from nodeprop.llm.label_model import LabelModel
from nodeprop.llm.personal_data import (
    SpanClassifier,
    find_personal_data,
    mask_personal_data,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    digits = extract_digits(match)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(8)
    numbers = "4111111111111111", "4111 1111", "10.0.", "255", "256", "007"
    fragments = [*"+.-@_ ()\n😀é1", "a@b.c", *numbers]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "1 " * 50_000,
        "a@" + "b." * 50_000,
        "é x@y.org 1.2.3.4" * 700,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "a@b.c_d@e.f")]
    spans_df = find_personal_data(create_documents_df(spark, rows))
    assert "Python" not in spans_df._jdf.queryExecution().executedPlan().toString()
    results = spans_df.collect()
    assert len(results) == len(rows)
    for row in results:
        spans = [(span.kind, span.start, span.end) for span in row.spans if span.base]
        assert sorted(spans) == sorted(reference_spans(row.text)), row.text


MASKING_CASES = {
    "To é@x jo@example.org, or +1 (202) 555-0143.": "To é@x [EMAIL], or [PHONE].",
    "😀 10.0.0.1\ufeff and 4111 1111 1111 1111": "😀 [IP]\ufeff and [CARD]",
    "root@10.20.30.40 is one span": "[EMAIL] is one span",
    "Her phone: 202-555-0143, SSN 219-09-9999": "Her phone: [PHONE], SSN [SSN]",
    "Dear Jane Roe, you live at 12 Quiet Elm Street now": "Dear [NAME], you live at [ADDRESS] now",
    "born on 1980-02-03; IBAN DE89 3704 0044 0532 0130 00": "born on [BIRTH_DATE]; IBAN [IBAN]",
    "card 378282246310005 expired": "card [CARD] expired",
}
CLEAN_TEXTS = [
    None,
    "",
    "Licensed under the Apache License, Version 2.0.",
    "The Green Valley opened on 2001-02-03 with 12 Big Red Doors",
    "order 202-555-0143 has ISBN 9780306406157 and build 300.1.2.3",
    "checksum ab4111111111111112cd",
]


def test_masks_pii_and_leaves_clean_text_unchanged(spark):
    texts = [*MASKING_CASES, *CLEAN_TEXTS]
    docs_df = create_documents_df(spark, enumerate(texts))
    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    assert [row.text for row in sorted(masked_df.collect())] == [
        *MASKING_CASES.values(),
        *CLEAN_TEXTS,
    ]


TRAINING_GIVEN_NAMES = [
    "Amara",
    "Kevin",
    "Nancy",
    "Oliver",
    "Søren",
    "Thandiwe",
    "Ximena",
    "Yusuf",
    "Zoë",
]
FAMILY_NAMES = ["Grant", "Okafor", "Walsh", "Miller", "Lindqvist", "Tanaka"]


def make_labelled_mentions():
    """Map sample texts to the person mentioned, or None. No built-in given names are used."""
    titled_names = [
        f"{given} {family}"
        for given in TRAINING_GIVEN_NAMES
        for family in FAMILY_NAMES[:2]
    ]
    untitled_names = [
        f"{given} {family}"
        for given in [*TRAINING_GIVEN_NAMES, "Unseen"]
        for family in FAMILY_NAMES[2:]
    ]
    mentions = {f"Dear Dr. {name}, welcome.": name for name in titled_names}
    mentions |= {f"We thank {name} for the figures.": name for name in untitled_names}
    negatives = [
        "Dear Valued Customer, welcome.",
        "Dear The Editors,",
        "Dear The Board,",
    ]
    negatives += [
        f"See The {letter}ox Gazette today." for letter in "BCDFGHJKLMNPQRSTVWXYZ"
    ]
    negatives += [
        "at Nancy Miller Hospital",
        "in Green Valley",
        "to Port Oliver",
        None,
        "",
    ]
    return mentions | dict.fromkeys(negatives)


def test_learns_given_names_only_from_distinct_titled_mentions(spark):
    texts = [
        *make_labelled_mentions(),
        *["Dear Valued Customer, welcome."] * 50,
        *EDGE_CASE_TEXTS,
    ]
    learned_df = learn_given_names(create_documents_df(spark, enumerate(texts)))
    assert sorted(name for (name,) in learned_df.collect()) == TRAINING_GIVEN_NAMES


@pytest.mark.parametrize(
    "inline_bytes", [gazetteer.INLINE_BYTES, 0], ids=["inline", "joined"]
)
def test_detects_learned_names_without_context_cues(
    spark, as_if_large, monkeypatch, inline_bytes
):
    monkeypatch.setattr(gazetteer, "INLINE_BYTES", inline_bytes)
    mentions = make_labelled_mentions()
    rows = [
        *enumerate(mentions),
        *[(None, "We thank Kevin Walsh for the figures.")] * 70,
    ]
    spans_df = find_personal_data(create_documents_df(spark, rows))
    assert "Python" not in spans_df._jdf.queryExecution().executedPlan().toString()
    results = spans_df.collect()
    assert len(results) == len(rows)
    detected = {
        (row.text, row.text[span.start : span.end])
        for row in results
        for span in row.spans
    }
    # Recall is 54/58. Context cues alone detect 18 of the names, and the base rules detect none.
    expected = {
        (text, name) for text, name in mentions.items() if name and "Unseen" not in name
    }
    assert len(expected) == 54 and expected <= detected
    # Precision is 54/57. All false positives come from context cues, not from the gazetteer.
    assert {span for _, span in detected - expected} == {
        "Valued Customer",
        "The Editors",
        "The Board",
    }


def test_gazetteer_includes_custom_names(spark):
    texts = ["We thank Amara Okafor.", "We thank Jane Roe.", "We thank Kevin Walsh."]
    docs_df = create_documents_df(spark, enumerate(texts))
    custom_names_df = create_documents_df(
        spark, [(" AMARA",), ("amara",), (None,), ("O'x')",), ("",)], "name string"
    )
    masked_df = mask_personal_data(
        docs_df, names=build_gazetteer(docs_df, custom_names_df)
    )
    assert [row.text for row in sorted(masked_df.collect())] == [
        *["We thank [NAME]."] * 2,
        texts[2],
    ]


def test_fit_on_empty_table_keeps_priors(spark):
    classifier = SpanClassifier.fit(create_documents_df(spark, []))
    assert list(classifier.reliabilities.values()) == pytest.approx([0.85] * 5)


def test_query_reports_counts_and_digests(spark, medium_dir):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    for doc_id, *actual in queries.personal_data_spans(spark, medium_dir).collect():
        spans = reference_spans(texts.pop(doc_id))
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert actual == [
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        ]
    assert not texts


def test_expectation_maximization_recovers_reliabilities():
    rng = np.random.default_rng(9)
    reliabilities = np.array([0.95, 0.8, 0.65, 0.9])
    true_labels = np.where(rng.random(30_000) < 0.25, 1, -1)[:, None]
    votes = np.where(rng.random((30_000, 4)) < reliabilities, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(0 * counts, patterns, counts, 1)
    assert model.reliabilities == pytest.approx(reliabilities, abs=0.02)
    assert model.shares == pytest.approx([0.25], abs=0.02)
