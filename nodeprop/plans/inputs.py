"""Jobs that validate and profile the input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    struct,
    when,
)

from nodeprop.domain import EMBEDDING_WIDTH, FEATURE_WIDTH, VARIANTS
from nodeprop.functions.labels import in_split, is_labelled
from nodeprop.operators import validation
from nodeprop.operators.features import usable_features
from nodeprop.operators.graph import counted_citations
from nodeprop.operators.scores import is_complete_id
from nodeprop.sources.csv_files import read_csv_columns, write_csv
from nodeprop.sources.stores import write_table
from nodeprop.sources.tables import SCHEMAS, Tables
from nodeprop.sources.workspace import resolve_output_dir

SPLITS = ("train", "val", "test")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers, labels, classes, feature vectors and citations, per split and overall."""
    tables = Tables(spark, data_dir)
    citation_counts = counted_citations(tables.citations, tables.papers)
    citation_counts = citation_counts.groupBy(col("src").alias("node_idx")).agg(
        F.sum("copies").alias("n_citations")
    )
    feature_flags = usable_features(tables.features).select(
        "node_idx", lit(1).alias("n_with_features")
    )
    split = when(in_split(*SPLITS), col("split")).otherwise("none")
    counts = (
        tables.papers.join(citation_counts, "node_idx", "left")
        .join(feature_flags, "node_idx", "left")
        .withColumn("label", when(is_labelled(), col("label")))
        .withColumn("scope", explode(array(split, lit("all"))))
        .groupBy("scope")
        .agg(
            count("*").alias("n_papers"),
            count("label").alias("n_labelled"),
            count_distinct("label").alias("n_classes"),
            F.sum("n_with_features").alias("n_with_features"),
            F.sum("n_citations").alias("n_citations"),
        )
    )
    scopes = spark.tvf.explode(lit([*SPLITS, "none", "all"])).toDF("scope")
    return scopes.join(counts, "scope", "left").fillna(0)


def validate_inputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    variant: str = VARIANTS[0],
) -> DataFrame:
    """Quarantine rows that fail validation and return their counts by source and problem."""
    tables = Tables(spark, data_dir)
    papers = tables.papers
    embeddings = tables.embeddings.filter(col("variant") == variant)
    checks = {
        "citations": (
            validation.find_citation_problems(tables.citations, papers),
            validation.CITATION_PROBLEMS,
        ),
        "papers": (validation.find_label_problems(papers), validation.LABEL_PROBLEMS),
        "paper_features": (
            validation.find_vector_problems(
                tables.features, "feat", FEATURE_WIDTH, papers
            ),
            validation.VECTOR_PROBLEMS,
        ),
        "paper_embeddings": (
            validation.find_vector_problems(embeddings, "emb", EMBEDDING_WIDTH, papers),
            validation.VECTOR_PROBLEMS,
        ),
        "paper_ids": (
            validation.find_id_problems(tables.paper_ids, papers),
            validation.ID_PROBLEMS,
        ),
    }
    violations = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (df.withColumn("source", lit(source)) for source, (df, _) in checks.items()),
    )
    quarantine = write_table(
        violations, f"{resolve_output_dir(spark, out_dir)}/quarantine.parquet"
    )

    problem_types = [
        struct(lit(source).alias("source"), lit(problem).alias("problem"))
        for source, (_, problems) in checks.items()
        for problem in problems
    ]
    counts = quarantine.groupBy("source", "problem").agg(count("*").alias("n"))
    return (
        spark.tvf.inline(array(*problem_types))
        .join(counts, ["source", "problem"], "left")
        .fillna(0)
    )


def read_id_map(spark: SparkSession, csv_dir: str, quarantine_dir: str) -> DataFrame:
    """Read a CSV id map as (node_idx, paper_id, n_records), quarantining incomplete records."""
    records = read_csv_columns(spark, csv_dir, SCHEMAS["paper_ids"])
    write_table(records.filter(~is_complete_id()), quarantine_dir)
    complete_records = records.filter(is_complete_id())
    return complete_records.groupBy("node_idx", "paper_id").agg(
        count("*").alias("n_records")
    )


def load_id_map_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the node-to-external-id map as CSV and read it back, preserving the ids."""
    out_dir = resolve_output_dir(spark, out_dir)
    write_csv(Tables(spark, data_dir).paper_ids, f"{out_dir}/id_map.csv")
    return read_id_map(
        spark, f"{out_dir}/id_map.csv", f"{out_dir}/id_map_quarantine.parquet"
    )
