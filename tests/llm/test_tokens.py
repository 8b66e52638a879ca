import hashlib
import os
import random
import zlib
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from nodeprop.llm import bpe, queries
from nodeprop.llm.bpe import decode_documents, encode_documents
from nodeprop.llm.elias_fano import EliasFano
from nodeprop.llm.frames import read_table
from nodeprop.llm.pretokens import SPLIT_PATTERN, split_into_chunks
from nodeprop.llm.token_files import ChunkEncoder, read_token_files, write_token_files
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df

TEXT_FRAGMENTS = [
    *" \n\t\r'.!s1é語😀\xa0\u2003\x85\x1c\u3000",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]


def make_edge_case_texts():
    rng = random.Random(11)
    return [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30)))
            for _ in range(600)
        ),
    ]


def read_tokenizer_definition(name: str) -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def vocabulary(spark):
    return queries.load_standard_vocabulary(spark)


@pytest.fixture(scope="module")
def by_ranks(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def with_end_id():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition("byte_bpe_50k.json"))
    encode = partial(tokenizer.encode, add_special_tokens=False)
    return lambda text: np.array([*encode(text or "").ids, 0], "<u4")


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join))
def test_cuts_change_no_pre_token(text):
    chunks = split_into_chunks(pa.array([text]))[0].to_pylist()
    pretokens = [
        pretoken
        for chunk in chunks
        for pretoken in regex.findall(SPLIT_PATTERN, chunk.decode())
    ]
    assert pretokens == regex.findall(SPLIT_PATTERN, text)


def test_chunking_preserves_pretokens_in_long_text():
    text = "".join(random.Random(18).choices(TEXT_FRAGMENTS, k=200_000))
    test_cuts_change_no_pre_token.hypothesis.inner_test(text)


def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary, by_ranks):
    rows = [
        *enumerate(make_edge_case_texts()),
        (3, "one"),
        (3, "another"),
        (None, "no id"),
    ]
    encoded_df = encode_documents(
        create_documents_df(spark, rows), vocabulary, block_bytes=2000
    )
    expected = [
        (doc_id, by_ranks(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert collect_sorted_rows(decode_documents(encoded_df, vocabulary)) == sorted(
        expected, key=repr
    )


def test_encoding_shuffles_only_words_and_token_ids(spark, vocabulary):
    encoded_df = encode_documents(create_documents_df(spark, [(1, "a b")]), vocabulary)
    assert (
        encoded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )


@pytest.mark.parametrize("n_words", [4000, 12_000])
def test_bucket_count_scales_with_distinct_words(
    spark, vocabulary, by_ranks, monkeypatch, n_words
):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 500)
    texts = [" ".join(map(str, range(start, n_words, 4))) for start in range(4)] * 3
    encoded_df = encode_documents(
        create_documents_df(spark, enumerate(texts)), vocabulary, block_bytes=2000
    )
    plan = encoded_df._jdf.queryExecution().executedPlan().toString()
    (n_buckets,) = regex.findall(r"Exchange \w+\(.*bucket#\d+\)*, (\d+)\)", plan)
    assert int(n_buckets) == pytest.approx(n_words / 250, rel=0.25)
    assert dict(encoded_df.collect()) == dict(enumerate(map(by_ranks, texts)))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, tmp_path, vocabulary, rows):
    docs_df = create_documents_df(spark, rows)
    decoded_df = decode_documents(encode_documents(docs_df, vocabulary), vocabulary)
    assert collect_sorted_rows(decoded_df) == [(1, [], b"")] * len(rows)
    write_token_files(
        docs_df,
        str(tmp_path),
        read_tokenizer_definition("byte_bpe_50k.json"),
        end_id=70_000,
    )
    end_id_only_row = (1, 0, 1, (70_000).to_bytes(4, "little"))
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == [
        end_id_only_row
    ] * len(rows)


def test_decoding_skips_null_and_unknown_ids(spark, vocabulary):
    encoded_df = spark.createDataFrame(
        [(None,), ([None, 64, -1, 10**6],)], "ids array<int>"
    )
    assert [
        row.decoded for row in decode_documents(encoded_df, vocabulary).collect()
    ] == [b"", b"a"]


def test_token_files_contain_all_documents_in_order(spark, tmp_path, with_end_id):
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *enumerate(make_edge_case_texts()),
    ]
    docs_df = create_documents_df(spark, reversed(rows))
    path = str(tmp_path)
    definition = read_tokenizer_definition("byte_bpe_50k.json")
    write_token_files(docs_df, path, definition, segment_bytes=700)

    token_ids = [with_end_id(text) for _, text in rows]
    offsets = np.cumsum([0, *map(len, token_ids)]).tolist()
    expected = [
        (row[0], offset, len(ids), ids.tobytes())
        for row, offset, ids in zip(rows, offsets, token_ids)
    ]
    assert collect_sorted_rows(read_token_files(spark, path)) == sorted(
        expected, key=repr
    )
    filtered_df = read_token_files(spark, path, between=(-5, 150))
    assert collect_sorted_rows(filtered_df) == sorted(expected[1:154], key=repr)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, path, definition)


def test_failed_write_can_be_retried(spark, tmp_path, monkeypatch):
    def raise_os_error(*_):
        raise OSError("crash made up for the test")

    docs_df = create_documents_df(spark, [(1, "one"), (2, "two")])
    path = str(tmp_path)
    definition = read_tokenizer_definition("byte_bpe_50k.json")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr("nodeprop.llm.token_files._segments", raise_os_error)
        write_token_files(
            docs_df.withColumn("text", lit("lost words")), path, definition
        )
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, path)
    write_token_files(docs_df, path, definition)
    assert collect_sorted_rows(read_token_files(spark, path).drop("ids")) == [
        (1, 0, 2),
        (2, 2, 2),
    ]


def test_other_tokenizers_encode_without_chunking():
    definition = read_tokenizer_definition("word_bpe_49k.json")
    texts = ["Two  Words, it's", ""]
    expected = Tokenizer.from_str(definition).encode_batch(
        texts, add_special_tokens=False
    )
    actual = ChunkEncoder(definition).encode(pa.array(texts))
    assert actual.to_pylist() == [encoding.ids for encoding in expected]


def test_chunk_boundaries_are_correct_with_invalid_utf8(with_end_id):
    # The first byte string deliberately contains invalid UTF-8.
    texts = [b"a \xff\xfe cut \xe8\xaa", b"whole again"]
    encoder = ChunkEncoder(read_tokenizer_definition("byte_bpe_50k.json"))
    actual = encoder.encode(pa.array(texts).view(pa.string())).to_pylist()
    assert actual == [
        with_end_id(text.decode(errors="replace"))[:-1].tolist() for text in texts
    ]


def test_round_trip_queries_match_reference_tokenizers(
    spark, small_dir, by_ranks, with_end_id
):
    rows = sorted(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    token_ids = [by_ranks(text) for _, text in rows]
    assert sorted(queries.bpe_round_trip(spark, small_dir).collect()) == [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for (doc_id, text), ids in zip(rows, token_ids)
    ]
    token_ids = [with_end_id(text) for _, text in rows]
    offsets = np.cumsum([0, *map(len, token_ids)])
    assert sorted(queries.token_file_round_trip(spark, small_dir).collect()) == [
        (row.doc_id, offset, len(ids), zlib.crc32(ids))
        for row, offset, ids in zip(rows, offsets, token_ids)
    ]


@settings(deadline=None, database=None)
@given(st.integers(1, 700), st.sampled_from([1, 2, 1000, 2**40]), st.data())
def test_elias_fano_select_returns_requested_range(count, max_gap, data):
    values = np.random.default_rng(count).integers(max_gap, size=count).cumsum()
    start = data.draw(st.integers(0, count - 1))
    stop = data.draw(st.integers(start + 1, count))
    encoded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert encoded.select(start, stop).tolist() == values[start:stop].tolist()


def test_elias_fano_encoded_size_is_near_optimal():
    values = np.random.default_rng(12).integers(2000, size=10_000).cumsum()
    bits_per_value = 8 * len(EliasFano.encode(values).to_bytes()) / len(values)
    assert bits_per_value < np.log2(values[-1] / len(values)) + 2.3
