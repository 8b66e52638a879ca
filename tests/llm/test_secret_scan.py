"""All credentials in this module are synthetic test data."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nodeprop.llm import queries
from nodeprop.llm.frames import read_table, materialize
from nodeprop.llm.secret_scan import (
    BASE_RULES,
    RULES,
    Segment,
    find_secrets,
    index_documents,
    search_index,
)
from nodeprop.llm.trigram_queries import MATCH_ALL, trigram_query
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df

KEYWORDS = "password|passwd|secret|token|api_?key"
REFERENCE_RULES = {
    "assign": (rf"""(?ai)({KEYWORDS})["']? *[:=] *["']?([\w+/.=-]+)""", 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_spans(text):
    spans = [
        (kind, *match.span(), *match.span(group))
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_direct_search_and_materialized_index_match_full_scan(spark):
    rng = random.Random(10)
    words = (
        "ToKeN",
        "to\u212aen",
        "api_key",
        "secret=",
        "AKIA",
        "ABCD0123",
        "0123abcd" * 2,
    )
    fragments = [*"=: \"'\n😀", *words]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=25)) for _ in range(1500)),
    ]
    rows = [*enumerate(texts), (9, texts[9]), (None, "passwd: abcdef")]
    expected = sorted(
        ((doc_id, reference_spans(text)) for doc_id, text in rows), key=repr
    )
    docs_df = create_documents_df(spark, rows)
    index_df = materialize(index_documents(docs_df))
    for spans_df in find_secrets(docs_df, BASE_RULES), search_index(
        index_df, BASE_RULES
    ):
        actual = [
            (row.doc_id, [tuple(span) for span in row.spans])
            for row in spans_df.collect()
        ]
        assert sorted(actual, key=repr) == expected


def test_each_rule_reports_match_and_secret_offsets(spark):
    # Each example is a full match, split into (prefix, secret, suffix).
    examples = {
        "assign": ("Api_Key' = '", "letmein", ""),
        "private_key": (
            "",
            "-----BEGIN RSA PRIVATE KEY-----\nxyz=\n-----END RSA KEY-----",
            "",
        ),
        "github_token": ("", f"ghp_{'x' * 36}", ""),
        "slack_token": ("", f"xoxb-{'x' * 10}", ""),
        "google_key": ("", f"AIza{'x' * 35}", ""),
        "web_token": ("", f"eyJ{'x' * 8}.eyJ{'y' * 8}.{'z' * 8}", ""),
        "url_password": ("://user:", "hunter2", "@"),
    }
    padding = "😀 word " * 300_000
    rows = list(
        enumerate(f"{padding}{''.join(parts)} end" for parts in examples.values())
    )
    results = sorted(find_secrets(create_documents_df(spark, rows)).collect())
    for (_, text), (_, (span,)), (kind, parts) in zip(
        rows, results, examples.items(), strict=True
    ):
        assert (span.kind, text[span.start : span.end]) == (kind, "".join(parts))
        assert text[span.secret_start : span.secret_end] == parts[1]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_tables_without_text(spark, rows):
    assert [
        row.spans for row in find_secrets(create_documents_df(spark, rows)).collect()
    ] == [[]] * len(rows)


def test_query_reports_counts_and_digests(spark, medium_dir):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    for doc_id, *actual in queries.secret_spans(spark, medium_dir).collect():
        spans = reference_spans(texts.pop(doc_id))
        serialized = ",".join(":".join(map(str, span[:3])) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert actual == [
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        ]
    assert not texts


def candidates(pattern: str, texts: list[str]) -> set[int]:
    segment = Segment.build(pa.array(range(len(texts))), pa.array(texts))
    return segment.candidates(trigram_query(re.compile(pattern)))


def test_index_prunes_candidates_only_for_rules_with_required_trigrams():
    texts = ["my APIKEY", "plain prose", "tok", "en", "a token"]
    assert candidates(BASE_RULES[0].pattern, texts) == {0, 4}
    assert trigram_query(re.compile(BASE_RULES[2].pattern)) == MATCH_ALL


PATTERNS = (
    r"(?i)kiss ab(c|d+)ef (abc)*x é{2,5}z?ab a(?!xyz)bc|\d (ab|c)\1xyz (abc){0}".split()
)


@pytest.mark.parametrize("pattern", [*PATTERNS, *(rule.pattern for rule in RULES[:7])])
@settings(deadline=None, database=None, max_examples=25)
@given(st.data())
def test_trigram_filter_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(pattern, alphabet=st.characters(codec="utf-8")))
    assert 1 in candidates(pattern, ["other", text])
