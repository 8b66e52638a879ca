from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from nodeprop.llm.bpe import decode_documents
from nodeprop.llm.frames import read_table, materialize
from nodeprop.llm.queries import load_standard_vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.llm.test_personal_data import reference_spans


def test_each_stage_processes_previous_stage_output(spark, small_dir, monkeypatch):
    stage_inputs = []

    def record_inputs(stage):
        def run_stage(session, docs_df, data_dir):
            stage_inputs.append(docs_df.collect())
            return stage(session, docs_df, data_dir)

        return run_stage

    stages = [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    tokens_df = corpus_pipeline.run(spark, small_dir)
    raw, filtered, deduplicated, masked, mixed = stage_inputs
    assert all(list(rows[0].asDict()) == list(raw[0].asDict()) for rows in stage_inputs)

    filtered_ids = {row.doc_id for row in filtered}
    labels = read_table(spark, small_dir, "labels").collect()
    assert set(filtered) < set(raw)
    assert sum(
        (doc_id in filtered_ids) == quality for doc_id, quality in labels
    ) > 0.95 * len(labels)

    clusters = brute_force_near_duplicates([(row.doc_id, row.text) for row in filtered])
    canonical_ids = {doc_id for doc_id, *_, is_canonical in clusters if is_canonical}
    assert {row.doc_id for row in deduplicated} == canonical_ids < filtered_ids

    assert any(reference_spans(row.text) for row in deduplicated)
    for before, after in zip(sorted(deduplicated), sorted(masked), strict=True):
        assert (after != before) == bool(reference_spans(before.text))
        assert (reference_spans(after.text), after.n_chars) == ([], len(after.text))

    assert set(mixed) <= set(masked)
    assert set(Counter(mixed).values()) == {1, 2}
    decoded = decode_documents(tokens_df, load_standard_vocabulary(spark)).collect()
    assert sorted((r.doc_id, r.decoded.decode()) for r in decoded) == sorted(
        r[:2] for r in mixed
    )


def test_tokenize_includes_digest_of_decoded_bytes(spark):
    rows = [(1, "two words"), (1, "two words"), (2, "naïve 文字\n"), (3, ""), (4, None)]
    tokens_df = corpus_pipeline.tokenize(spark, create_documents_df(spark, rows), "")
    assert tokens_df.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
    expected = [
        (doc_id, sha256((text or "").encode()).hexdigest()) for doc_id, text in rows
    ]
    assert (
        sorted((row.doc_id, row.decoded_sha256) for row in tokens_df.collect())
        == expected
    )
    assert (
        corpus_pipeline.tokenize(spark, create_documents_df(spark, []), "").count() == 0
    )


def test_restart_resumes_after_last_completed_stage(
    spark, small_dir, tmp_path, monkeypatch
):
    calls = []

    def make_halving_stage(name: str):
        def run_stage(session, docs_df, data_dir):
            calls.append(name)
            if calls == ["first", "second"]:
                return docs_df.filter(
                    "raise_error('crash made up for the test') IS NULL"
                )
            return docs_df.filter("doc_id % 2 = 0").selectExpr("doc_id div 2 AS doc_id")

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_halving_stage("first"), make_halving_stage("second")],
    )
    with pytest.raises(Exception, match="made up for the test"):
        corpus_pipeline.run(spark, small_dir, tmp_path)
    for _ in range(2):
        assert corpus_pipeline.run(spark, small_dir, tmp_path).count() == 50
    assert calls == ["first", "second", "second"]
    assert spark.read.parquet(f"{tmp_path}/second.parquet").count() == 50
    with pytest.raises(ValueError, match="was made from"):
        corpus_pipeline.run(spark, f"{small_dir}/.", tmp_path)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stages_preserve_columns_on_edge_case_and_empty_input(
    spark, small_dir, name, stage
):
    texts = [*EDGE_CASE_TEXTS, None, "one", "many words " * 200_000]
    rows = [
        (doc_id, text, None)
        for doc_id, text in [*enumerate(texts), (3, "one"), (None, "one")]
    ]
    docs_df = create_documents_df(
        spark, rows, "doc_id long, text string, source string"
    )
    result_df, empty_df = (
        materialize(stage(spark, df, small_dir)) for df in (docs_df, docs_df.limit(0))
    )
    assert (
        result_df.columns == empty_df.columns == docs_df.columns
        and empty_df.count() == 0
    )

    input_counts = Counter(rows)
    output_counts = Counter(row[:3] for row in result_df.collect())
    if name == "near_duplicates":
        assert (
            input_counts - output_counts == {(8, "one", None): 1}
            and output_counts < input_counts
        )
    else:
        allowed_ratios = {"quality": {0, 1}, "personal_data": {1}, "mix": {1, 2}}[name]
        assert (
            set(output_counts) <= set(input_counts)
            and {output_counts[row] / input_counts[row] for row in input_counts}
            <= allowed_ratios
        )
