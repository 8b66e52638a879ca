"""Corpus table schemas and readers, and DataFrame helpers shared by the operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, struct

from nodeprop.operators.skew import HotKeys
from nodeprop.session import settings
from nodeprop.sources.tables import read_parquet
from nodeprop.sources.workspace import temporary_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Spark's default batch sizes suit narrow rows; full-text batches would take hundreds of megabytes.
WRITE_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet(
        spark, f"{str(folder).rstrip('/')}/{name}.parquet", SCHEMAS[name]
    )


def read_tokenizer_file(
    spark: SparkSession, name: str, folder: str | None = None
) -> bytes:
    """Read a vocabulary file from `folder`, a local path or Spark URI (default: TOKENIZER_DIR)."""
    path = f"{folder or os.environ['TOKENIZER_DIR']}/{name}"
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select doc_id and text, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a temporary table in shared storage and free its shuffle files immediately."""
    with settings(df.sparkSession, WRITE_SETTINGS):
        return temporary_table(df)


def wrap_row(docs: DataFrame, **keys: Column) -> DataFrame:
    """Nest all columns in a `row` struct to avoid name collisions with intermediate columns."""
    return docs.select(
        struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )


def unwrap_row(df: DataFrame, **results: Column) -> DataFrame:
    """Undo `wrap_row` and add the `results` columns, replacing any columns with the same name."""
    retained_names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    with_results = df.select(
        "row", *(result.alias(name) for name, result in results.items())
    )
    return with_results.select(
        *(col("row")[name].alias(name) for name in retained_names), *results
    )


def filter_duplicate_keys(df: DataFrame, **key_aggregates: Column) -> DataFrame:
    """Keep rows whose `key` occurs more than once, and add `key_aggregates` computed per key.

    Keys are counted with partial aggregation, and hot keys are salted for the join back.
    `df` is read twice, so it should be materialized.
    """
    aggregates = [aggregate.alias(name) for name, aggregate in key_aggregates.items()]
    key_counts = df.groupBy("key").agg(count("*").alias("count"), *aggregates)
    duplicate_keys = materialize(key_counts.filter(col("count") > 1))
    return HotKeys(duplicate_keys, ["key"], counted=True).join(
        df, duplicate_keys.drop("count")
    )
