"""Test that every text operator processes multi-megabyte documents without truncation."""

import random
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from nodeprop.llm import queries
from nodeprop.llm.pretokens import SPLIT_PATTERN
from tests.llm.corpora import random_text, split_words

# The email address and password are fake test data.
EMAIL = "nobody@example.org"
SECRET = "password=made-up-123"
LONG_TEXT = (
    f"{random_text(random.Random(21), 370_000)} write to {EMAIL} with {SECRET} today"
)
WORDS = split_words(LONG_TEXT)
TEXTS = [LONG_TEXT, f"again {LONG_TEXT}", " ".join(WORDS[-30:])]
FIRST_ID = 10**12


@pytest.fixture(scope="module")
def answers(spark, small_dir, tmp_path_factory):
    """Provide a function that queries the small corpus plus TEXTS and returns rows for TEXTS."""
    folder = tmp_path_factory.mktemp("long")
    docs = pq.read_table(f"{small_dir}/documents.parquet")
    rows = [{"doc_id": FIRST_ID + i, "text": text} for i, text in enumerate(TEXTS)]
    extra_docs = pa.Table.from_pylist(rows, docs.schema)
    pq.write_table(pa.concat_tables([docs, extra_docs]), folder / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{small_dir}/labels.parquet"), folder / "labels.parquet"
    )
    return lambda query: sorted(
        query(spark, str(folder)).filter(f"doc_id >= {FIRST_ID}").collect()
    )


def test_removes_duplicate_substrings(answers):
    assert len(LONG_TEXT) > 2 * 2**20
    assert [row.n_removed for row in answers(queries.substring_dedup)] == [
        0,
        len(WORDS),
        30,
    ]


def test_groups_near_duplicates(answers):
    actual = answers(queries.near_dedup)
    assert [row.component_id - FIRST_ID for row in actual] == [0, 0, 2]
    assert actual[0].n_shingles == len(set(zip(*(WORDS[i:] for i in range(5)))))


def test_source_mix_counts_all_words(answers):
    assert [row.size for row in answers(queries.source_mix)] == [
        len(WORDS),
        len(WORDS) + 1,
        30,
    ]


@pytest.mark.parametrize(
    ("query", "kind", "planted"),
    [
        (queries.personal_data_spans, "email", EMAIL),
        (queries.secret_spans, "assign", SECRET),
    ],
)
def test_detects_span_at_end_of_text(answers, query, kind, planted):
    for text, row in zip(TEXTS, answers(query), strict=True):
        start = text.index(planted)
        assert f"{kind}:{start}:{start + len(planted)}" in row.spans.split(",")


def test_round_trips_preserve_all_tokens(spark, answers):
    ranks = queries.load_standard_vocabulary(spark).ranks
    encoder = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    results = answers(queries.bpe_round_trip), answers(queries.token_file_round_trip)
    for text, decoded, written in zip(TEXTS, *results, strict=True):
        assert (
            decoded.n_tokens
            == written.n_tokens - 1
            == len(encoder.encode_ordinary(text))
        )
        assert decoded.decoded_sha256 == sha256(text.encode()).hexdigest()


def test_computes_quality_scores(answers):
    score, near_duplicate_score, _ = (
        row.score for row in answers(queries.quality_scores)
    )
    assert 0 <= score <= 1 and near_duplicate_score == pytest.approx(score, abs=0.01)
