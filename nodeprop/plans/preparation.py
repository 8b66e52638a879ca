"""Convert raw records keyed by external ids into the input tables for all other jobs."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    first,
    flatten,
    lit,
    sort_array,
    when,
)

from nodeprop.domain import FEATURE_WIDTH
from nodeprop.functions.labels import is_labelled
from nodeprop.functions.vectors import empty_long_array, coalesce_to_zeros
from nodeprop.operators.features import usable_features
from nodeprop.operators.graph import degrees
from nodeprop.operators.numbering import with_sorted_position
from nodeprop.operators.skew import skew_join, skew_join_wide, repeat_rows
from nodeprop.session import run_concurrently
from nodeprop.sources.csv_files import write_csv
from nodeprop.sources.stores import write_table
from nodeprop.sources.tables import Tables, read_parquet
from nodeprop.sources.workspace import temporary_table

RAW_SCHEMAS = {
    "papers": "paper_id string, label int, split string",
    "paper_features": "paper_id string, feat array<float>",
    "citations": "src string, dst string",
}


def _find_rejected_records(
    records: DataFrame, invalid_ids: DataFrame, reason: str
) -> DataFrame:
    """Return records whose paper_id is null or in `invalid_ids`, with a `problem` column."""
    has_id = col("paper_id").isNotNull()
    non_null = records.filter(has_id)
    invalid_ids = temporary_table(invalid_ids.select("paper_id"))
    invalid = skew_join(
        non_null, invalid_ids, ["paper_id"], "left_semi", profile=non_null
    )
    reason_col = when(has_id, reason).otherwise("null_id")
    return invalid.unionByName(records.filter(~has_id)).withColumn(
        "problem", reason_col
    )


def _aggregate_by_id(records: DataFrame) -> DataFrame:
    """Count records per non-null paper_id. Other columns are reliable only if `count` is 1."""
    first_values = (
        first(name).alias(name) for name in records.drop("paper_id").columns
    )
    non_null = records.filter(col("paper_id").isNotNull())
    return non_null.groupBy("paper_id").agg(count("*").alias("count"), *first_values)


def index_papers(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return papers with a unique id, indexed from 0 in id order, and the rejected records."""
    id_counts = temporary_table(_aggregate_by_id(records))
    indexed = with_sorted_position(id_counts.filter(col("count") == 1), ["paper_id"])
    label = when(is_labelled(), col("label")).alias("label")
    papers = indexed.select(
        col("position").alias("node_idx"), "paper_id", label, "split"
    )
    duplicate_ids = id_counts.filter(col("count") > 1)
    return temporary_table(papers), _find_rejected_records(
        records, duplicate_ids, "shared_id"
    )


def reindex_features(
    records: DataFrame, id_map: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return feature vectors keyed by node_idx, and the rejected records.

    Papers without exactly one usable vector get a zero vector.
    """
    has_id = col("paper_id").isNotNull()
    is_unique = col("count").eqNullSafe(1)
    counts = usable_features(records).groupBy("paper_id").count()
    papers = temporary_table(id_map.join(counts, "paper_id", "left"))
    # Both results are read from this table, so the vectors are shuffled only once.
    joined = temporary_table(
        skew_join_wide(records.filter(has_id), papers, ["paper_id"], "left")
    )
    valid = usable_features(joined.filter(is_unique))
    combined = valid.unionByName(papers.filter(~is_unique), allowMissingColumns=True)
    features = combined.select(
        "node_idx", coalesce_to_zeros(col("feat"), FEATURE_WIDTH).alias("feat")
    )
    unmatched = joined.filter(col("node_idx").isNull()).select(*records.columns)
    reason = when(has_id, "unknown_id").otherwise("null_id")
    return features, unmatched.union(records.filter(~has_id)).withColumn(
        "problem", reason
    )


def reindex_citations(
    records: DataFrame, id_map: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return citations mapped to node_idx as (src, dst, copies), and the rejected records."""
    non_null = records.dropna()
    edges = non_null.groupBy("src", "dst").agg(count("*").alias("copies"))
    for key in ("src", "dst"):
        lookup = id_map.select(
            col("paper_id").alias(key), col("node_idx").alias(f"{key}_idx")
        )
        edges = skew_join(edges, lookup, [key], "left", profile=non_null)
    edges = temporary_table(edges)

    def any_null(src_col: str, dst_col: str) -> Column:
        return col(src_col).isNull() | col(dst_col).isNull()

    unmatched = repeat_rows(
        edges.filter(any_null("src_idx", "dst_idx")), "copies"
    ).select("src", "dst")
    reason = when(any_null("src", "dst"), "null_id").otherwise("unknown_id")
    rejected = (
        records.filter(any_null("src", "dst"))
        .union(unmatched)
        .withColumn("problem", reason)
    )
    return (
        edges.dropna().selectExpr("src_idx AS src", "dst_idx AS dst", "copies"),
        rejected,
    )


def prepare(spark: SparkSession, raw_dir: str, out_dir: str) -> None:
    """Read the RAW_SCHEMAS tables from `raw_dir` and write the prepared tables to `out_dir`.

    Writes papers, citations, paper_features and node_degrees keyed by contiguous node indices, and
    the mapping to external ids as both paper_ids and id_map.csv. Ids are matched exactly.
    All papers with a duplicate id are rejected, as is any record whose id is null or matches no
    accepted paper. Rejected records go to the quarantine table with their `source` and `problem`.
    """
    if str(raw_dir).rstrip("/") == str(out_dir).rstrip("/"):
        raise ValueError("the prepared tables would replace the raw ones")
    raw = {
        name: read_parquet(spark, f"{raw_dir}/{name}.parquet", schema)
        for name, schema in RAW_SCHEMAS.items()
    }
    papers, rejected_papers = index_papers(raw["papers"])
    id_map = papers.select("node_idx", "paper_id")
    (features, rejected_features), (citations, rejected_citations) = run_concurrently(
        spark,
        lambda: reindex_features(raw["paper_features"], id_map),
        lambda: reindex_citations(raw["citations"], id_map),
    )
    rejected = zip(
        RAW_SCHEMAS, (rejected_papers, rejected_features, rejected_citations)
    )
    outputs = {
        "papers": papers.drop("paper_id"),
        "paper_ids": id_map,
        "paper_features": features,
        "citations": repeat_rows(citations, "copies").drop("copy"),
        "node_degrees": degrees(citations, papers),
        "quarantine": reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            (records.withColumn("source", lit(source)) for source, records in rejected),
        ),
    }
    for name, df in outputs.items():
        write_table(df, f"{out_dir}/{name}.parquet")
    write_csv(id_map, f"{out_dir}/id_map.csv")


def read_prepared_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the outputs of `prepare` into one row per paper; `cites` lists its references."""
    tables = Tables(spark, data_dir)
    schema = "node_idx bigint, out_deg bigint, in_deg bigint"
    counts = tables.citations.groupBy("src", "dst").count()
    dst_arrays = sort_array(collect_list(array_repeat("dst", col("count").cast("int"))))
    references = counts.groupBy(col("src").alias("node_idx")).agg(
        flatten(dst_arrays).alias("cites")
    )
    metadata = (
        tables.paper_ids.join(tables.papers, "node_idx")
        .join(
            read_parquet(spark, f"{data_dir}/node_degrees.parquet", schema), "node_idx"
        )
        .join(references, "node_idx", "left")
        .withColumn("cites", coalesce("cites", empty_long_array()))
    )
    # Build the hash table on the narrow side to avoid sorting and spilling the vectors.
    joined = metadata.hint("shuffle_hash").join(tables.features, "node_idx", "left")
    return joined.select(
        "paper_id", "node_idx", "split", "label", "feat", "cites", "out_deg", "in_deg"
    )
