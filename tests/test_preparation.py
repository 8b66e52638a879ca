"""Test data preparation using synthetic raw records."""

import pytest
from pyspark.sql.functions import array_repeat, col, lit, sin, transform
from nodeprop.plans.preparation import (
    RAW_SCHEMAS,
    prepare,
    read_prepared_papers,
    reindex_features,
)
from nodeprop.sources.workspace import temporary_table
from tests.test_shuffle_volume import shuffled_bytes

SPECIAL_CHARS_ID = ' a,"b"\n'


def constant_vector(value: float) -> list[float]:
    return [value] * 300


def write_raw_tables(spark, output_dir, **tables) -> None:
    for name, schema in RAW_SCHEMAS.items():
        df = spark.createDataFrame(tables.get(name, []), schema)
        df.coalesce(2).write.parquet(f"{output_dir}/{name}.parquet")


def test_prepare_handles_empty_input_and_rejects_overwriting_raw_tables(
    spark, tmp_path
):
    write_raw_tables(spark, tmp_path)
    with pytest.raises(ValueError, match="replace"):
        prepare(spark, tmp_path, f"{tmp_path}/")
    prepare(spark, tmp_path, f"{tmp_path}/out")
    assert read_prepared_papers(spark, f"{tmp_path}/out").count() == 0


def test_reindex_features_shuffles_vectors_once_for_both_outputs(spark, as_if_large):
    id_mapping_df = spark.range(2000).selectExpr(
        "id AS node_idx", "string(id) AS paper_id"
    )
    feat = array_repeat(lit(0), 300)
    feat = transform(feat, lambda _, i: sin(col("node_idx") * 300 + i).cast("float"))
    records_df = temporary_table(id_mapping_df.select("paper_id", feat.alias("feat")))
    with shuffled_bytes(spark) as bytes_written:
        features_df, rejected_df = reindex_features(
            records_df, id_mapping_df.filter("node_idx >= 100")
        )
        assert (len(features_df.toArrow()), len(rejected_df.toArrow())) == (1900, 100)
    assert bytes_written[0] < 1.5 * 2000 * 300 * 4
