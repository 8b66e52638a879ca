import os
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nodeprop.llm import queries
from nodeprop.llm.frames import read_table, materialize
from nodeprop.llm.spellers import ByteLevelTokenizer, SentencePieceTokenizer
from nodeprop.llm.token_alignment import (
    MAX_BROADCAST_PAIRS,
    align_tokens,
    count_links,
    with_groups,
    with_link_support,
    with_links,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, random_text

TEXT_FRAGMENTS = [
    *"  \n\r\t'.,1é文😀\x00\xa0",
    "the",
    "ing",
    "'s",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
]


def get_vocabulary_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_file(str(get_vocabulary_path("byte_bpe_50k.json")))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_file=str(get_vocabulary_path("piece_bpe_32k.model"))
    )


def brute_force_alignment(text):
    """Encode the full text with both libraries; return A IDs, B IDs, (a, b, cut) links and serialized groups."""
    tokenizer_a, tokenizer_b = libraries()
    encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text or "")
    b_token_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(tokenizer_b.id_to_piece, b_ids))
    ]
    if not text or b"".join(b_token_bytes) != f" {text}".encode():
        return [], [], [], ""
    a_ids = encoding.ids
    a_ends, b_ends = (
        list(accumulate(map(len, tokens)))
        for tokens in (encoding.tokens, b_token_bytes)
    )
    links = [
        (i, j, end == b_ends[j])
        for i, (start, end) in enumerate(pairwise([0, *a_ends]))
        for j in range(bisect_right(b_ends, start), bisect_left(b_ends, end) + 1)
    ]
    groups = [
        "|".join(
            ",".join(map(str, ids[bisect_right(ends, start) : bisect_right(ends, end)]))
            for ids, ends in ((a_ids, a_ends), (b_ids, b_ends))
        )
        for start, end in pairwise([0, *sorted(set(a_ends) & set(b_ends))])
    ]
    return a_ids, b_ids, links, ";".join(groups)


def expected_reports(rows):
    """Return (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) for each row."""
    alignments = [brute_force_alignment(text) for _, text in rows]
    pairs = [[(a[i], b[j]) for i, j, _ in links] for a, b, links, _ in alignments]
    counts = Counter(pair for doc_pairs in pairs for pair in doc_pairs)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (doc_id, len(a), len(b), groups.count("|"), len(doc_pairs))
        + (
            sum(counts[p] == max_counts[p[1]] for p in doc_pairs),
            sum(counts[p] for p in doc_pairs),
            groups,
        )
        for (doc_id, _), (a, b, _, groups), doc_pairs in zip(rows, alignments, pairs)
    ]


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(6)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(1, 30))) for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "a ",
        "a  ",
        "low ▁ line",
        random_text(rng, 2000),
        *random_texts,
    ]
    return [*enumerate(texts), (3, texts[3]), (None, "no id")]


@pytest.fixture(scope="module")
def aligned(spark, odd_rows):
    return materialize(
        align_tokens(
            create_documents_df(spark, odd_rows),
            *queries.load_standard_tokenizers(spark),
        )
    )


def test_links_and_groups_match_brute_force(aligned, odd_rows):
    actual = [
        (
            row.doc_id,
            row.a_ids,
            row.b_ids,
            [tuple(link) for link in row.links],
            row.groups,
        )
        for row in with_links(with_groups(aligned)).collect()
    ]
    expected = [(doc_id, *brute_force_alignment(text)) for doc_id, text in odd_rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert sum(not groups for *_, groups in actual) == 3


@pytest.mark.parametrize("broadcast_pairs", [MAX_BROADCAST_PAIRS, 50, 0])
def test_link_support_is_independent_of_broadcast_limit(
    aligned, odd_rows, broadcast_pairs
):
    support_df = with_link_support(
        aligned, count_links(aligned), broadcast_pairs, add_groups=True
    )
    actual = collect_sorted_rows(support_df.drop("a_ids", "b_ids", "steps"))
    assert actual == sorted(expected_reports(odd_rows), key=repr)


def test_aligns_multi_megabyte_text_without_truncation(spark):
    phrase = "unbelievably 12345 naïve"
    n_repeats = 120_000
    docs_df = create_documents_df(
        spark, [(1, phrase), (2, " ".join([phrase] * n_repeats))]
    )
    grouped_df = with_groups(
        align_tokens(docs_df, *queries.load_standard_tokenizers(spark))
    )
    short_row, long_row = sorted(grouped_df.collect())
    assert (long_row.n_links, long_row.steps) == (
        n_repeats * short_row.n_links,
        n_repeats * short_row.steps,
    )
    assert long_row.groups == ";".join([short_row.groups] * n_repeats)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tables_without_text(spark, rows):
    aligned_df = materialize(
        align_tokens(
            create_documents_df(spark, rows), *queries.load_standard_tokenizers(spark)
        )
    )
    result_df = with_links(
        with_groups(with_link_support(aligned_df, count_links(aligned_df)))
    )
    assert collect_sorted_rows(result_df) == [
        (doc_id, *[0] * 6, "", [], [], []) for doc_id, _ in rows
    ]


def test_query_matches_brute_force(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (*counts, groups and sha256(groups.encode()).hexdigest())
        for *counts, groups in expected_reports(rows)
    ]
    assert sorted(queries.tokenizer_alignment(spark, small_dir).collect()) == sorted(
        expected
    )


@cache
def spellers():
    return (
        ByteLevelTokenizer(get_vocabulary_path("byte_bpe_50k.json").read_bytes()),
        SentencePieceTokenizer(get_vocabulary_path("piece_bpe_32k.model").read_bytes()),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), min_size=1
    ).map("".join)
)
def test_chunked_encoding_matches_full_text_encoding(text):
    (tokenizer_a, tokenizer_b), prefixed_texts = libraries(), pa.array([f" {text}"])
    actual = [tokenizer.encode(prefixed_texts)[0].as_py() for tokenizer in spellers()]
    assert actual == [
        tokenizer_a.encode(f" {text}", add_special_tokens=False).ids,
        tokenizer_b.encode(text),
    ]
