import logging

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import array, col

from nodeprop.operators.features import standardize_vector, resolve_variant_name
from nodeprop.plans import features
from tests.brute_force import DenseNetwork, dense, standardize
from tests.helpers import assert_close, collect_columns_by_id
from tests.odd_tables import write_rows


def reference_pca(x, n_components=196):
    u, s, _ = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    projected = u * np.where(s**2 > 1e-9 * s[0] ** 2, s, 0)
    return np.pad(projected, [(0, 0), (0, n_components)])[:, :n_components]


def assert_close_up_to_sign(actual, expected, tolerance):
    signs = np.where((actual * expected).sum(axis=0) < 0, -1, 1)
    assert_close(actual, expected * signs, tolerance)


def valid_feature_matrix(data):
    ids = np.array(sorted(data.usable_features))
    return ids, np.array([data.usable_features[node] for node in ids])


def test_assembled_table_contains_features_labels_and_masks(
    spark, data_dir, tmp_path, caplog
):
    data = dense(data_dir)
    with caplog.at_level(logging.INFO, "nodeprop"):
        features.assemble_features(spark, data_dir, tmp_path)
    actual = collect_columns_by_id(
        spark.read.parquet(f"{tmp_path}/assembled_features.parquet"), data.ids
    )
    assert_close(actual["x"], data.assembled, 1e-6)
    assert actual["label"].tolist() == [
        label if label >= 0 else None for label in data.label
    ]
    assert (actual["train_mask"] == data.labelled("train")).all()
    assert (actual["val_mask"] == data.labelled("val")).all()
    assert (actual["test_mask"] == (data.split == "test")).all()
    assert (
        f"'citations': {data.given.sum():.0f}, 'papers': {len(data.ids)}" in caplog.text
    )


def test_scaled_first_does_not_scale_degrees_or_embeddings(spark, data_dir):
    data = dense(data_dir)
    actual = collect_columns_by_id(
        features.assemble_features_scaled_first(spark, data_dir), data.ids
    )
    assert_close(
        actual["x"], np.hstack([standardize(data.x), data.degrees, data.emb]), 1e-6
    )


def test_scaled_first_applies_pca_to_features_and_degrees_jointly(spark, odd_dir):
    data = dense(odd_dir)
    result_df = features.assemble_features_scaled_first(spark, odd_dir, n_components=20)
    reduced = reference_pca(np.hstack([standardize(data.x), data.degrees]), 20)
    assert_close_up_to_sign(
        collect_columns_by_id(result_df, data.ids)["x"],
        np.hstack([reduced, data.emb]),
        1e-5,
    )


def test_reduced_features_are_standardized_principal_components(spark, data_dir):
    data = dense(data_dir)
    actual = collect_columns_by_id(
        features.assemble_features_reduced(spark, data_dir), data.ids
    )
    scaled = standardize(np.hstack([reference_pca(data.x), data.emb]))
    assert_close_up_to_sign(actual["x"], np.hstack([scaled, data.degrees]), 1e-5)


def test_pca_matches_reference_svd(spark, data_dir):
    ids, x = valid_feature_matrix(dense(data_dir))
    actual = collect_columns_by_id(features.pca_reduce_features(spark, data_dir), ids)
    assert_close_up_to_sign(actual["x"], reference_pca(x), 1e-6)


def test_explained_variance(spark, data_dir):
    _, x = valid_feature_matrix(dense(data_dir))
    actual = features.pca_explained_variance(spark, data_dir).toPandas()
    variances = reference_pca(x).var(axis=0, ddof=1)
    ratios = variances / x.var(axis=0, ddof=1).sum()
    assert actual["component"].tolist() == list(range(1, 197))
    assert_close(
        actual.iloc[:, 1:], np.column_stack([variances, ratios, ratios.cumsum()]), 1e-10
    )


@pytest.mark.parametrize("vectors", [[], [None], [[0.1] * 300], [[0.1] * 300] * 7])
def test_handles_zero_variance_features(spark, tmp_path, vectors):
    write_rows(tmp_path, "paper_features", list(enumerate(vectors)))
    assert features.pca_explained_variance(spark, tmp_path).count() == 0
    for job, width in (
        (features.pca_reduce_features, 196),
        (features.standardize_features, 300),
    ):
        actual = [row.x for row in job(spark, tmp_path).collect()]
        assert actual == [[0] * width for vector in vectors if vector]


def test_standardization_is_stable_with_large_mean_and_many_partitions(spark):
    df = spark.range(0, 400, numPartitions=40).withColumn(
        "x", array(1e9 + col("id") % 2)
    )
    scaled = df.select(standardize_vector(df, col("x"))[0]).toPandas()
    assert_close(scaled.abs(), 1)


def test_appends_label_embeddings_with_and_without_max_norm(spark, data_dir):
    data = dense(data_dir)
    result = features.append_label_embedding(spark, data_dir).toArrow()
    assert len(result) == 2 * len(data.ids)
    for model in ("label_sage", "label_attn"):
        actual = collect_columns_by_id(
            result.filter(pc.field("model_name") == model), data.ids
        )
        assert (actual["code"] == data.codes("train")).all()
        assert_close(
            actual["h"], DenseNetwork(data, model).inputs(data.codes("train"), data.x)
        )


def test_unknown_variant_index_defaults_to_citation_variant():
    names = [resolve_variant_name(index) for index in (-1, 0, 1, 4, 5, 6)]
    assert names == [
        "walk_cite",
        "walk_cite",
        "walk_1",
        "walk_4",
        "walk_cite",
        "walk_cite",
    ]
