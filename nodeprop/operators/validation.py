"""Data quality and referential integrity checks for the input tables.

Each function returns one row per violation, with its `problem` type and the ids involved.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from nodeprop.functions.labels import in_split, is_labelled
from nodeprop.functions.vectors import is_valid_vector
from nodeprop.operators.scores import distinct_external_ids
from nodeprop.operators.skew import skew_join, repeat_rows
from nodeprop.sources.workspace import checkpoint

CITATION_PROBLEMS = ("null_end", "unknown_paper")
LABEL_PROBLEMS = ("unlabelled",)
VECTOR_PROBLEMS = ("unknown_paper", "unusable", "missing")
ID_PROBLEMS = ("missing", "ambiguous")


def find_citation_problems(citations: DataFrame, papers: DataFrame) -> DataFrame:
    has_null_endpoint = col("src").isNull() | col("dst").isNull()
    non_null = citations.filter(~has_null_endpoint)
    edges = non_null.groupBy("src", "dst").agg(count("*").alias("copies"))
    for endpoint in ("src", "dst"):
        ids = papers.select(
            col("node_idx").alias(endpoint), lit(True).alias(f"known_{endpoint}")
        )
        edges = skew_join(edges, ids, [endpoint], "left", profile=non_null)
    unmatched = checkpoint(
        edges.filter(col("known_src").isNull() | col("known_dst").isNull())
    )
    invalid = citations.filter(has_null_endpoint).union(
        repeat_rows(unmatched, "copies").select("src", "dst")
    )
    problem = when(has_null_endpoint, "null_end").otherwise("unknown_paper")
    return invalid.select(problem.alias("problem"), "src", "dst")


def find_label_problems(papers: DataFrame) -> DataFrame:
    unlabelled = papers.filter(in_split("train", "val") & ~is_labelled())
    return unlabelled.select(lit("unlabelled").alias("problem"), "node_idx")


def find_vector_problems(
    vectors: DataFrame, column: str, width: int, papers: DataFrame
) -> DataFrame:
    validated = vectors.select(
        "node_idx", is_valid_vector(col(column), width).alias("usable")
    )
    joined = validated.join(
        papers.select("node_idx", lit(True).alias("known")), "node_idx", "full"
    )
    problem = (
        when(col("known").isNull(), "unknown_paper")
        .when(col("usable").isNull(), "missing")
        .when(~col("usable"), "unusable")
    )
    return joined.select(problem.alias("problem"), "node_idx").filter(
        col("problem").isNotNull()
    )


def find_id_problems(paper_ids: DataFrame, papers: DataFrame) -> DataFrame:
    id_counts = papers.join(
        distinct_external_ids(paper_ids).groupBy("node_idx").count(), "node_idx", "left"
    )
    problem = when(col("count").isNull(), "missing").when(col("count") > 1, "ambiguous")
    return id_counts.select(problem.alias("problem"), "node_idx").filter(
        col("problem").isNotNull()
    )
