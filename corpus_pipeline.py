"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
stages but the last preserve the columns of `docs`, whatever their names. Every stage handles texts
of any length without truncation, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from nodeprop.llm.bpe import encode_and_decode
from nodeprop.llm.frames import WRITE_SETTINGS, read_table
from nodeprop.llm.mixing import apply_mix
from nodeprop.llm.near_duplicates import drop_near_duplicates
from nodeprop.llm.personal_data import mask_personal_data
from nodeprop.llm.quality import fit_quality_rules, filter_by_quality
from nodeprop.llm.queries import (
    QUALITY_THRESHOLD,
    is_held_out,
    build_standard_mix,
    load_standard_vocabulary,
)
from nodeprop.session import settings
from nodeprop.sources.files import Folder
from nodeprop.sources.workspace import PARQUET_OPTIONS, resolve_output_dir, table_scope

_FINISHED = "_FINISHED"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit quality rules on the labelled documents in `sf_dir`, and use them to filter `docs`.

    Each row is evaluated independently, on its text only. Null text is treated as an empty string.
    """
    examples, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    rules = fit_quality_rules(examples, labels.filter(~is_held_out()))
    return filter_by_quality(docs, rules, QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id in each group of near duplicates.

    Rows with no words or a null doc_id are always kept. Rows that share a doc_id are kept or
    dropped together.
    """
    return drop_near_duplicates(docs)


def anonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data, and recompute `n_chars` if the column exists.

    All rows are kept, including duplicates, and null text stays null.
    """
    updated_columns = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return mask_personal_data(docs).withColumns(updated_columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size. Repeated documents keep their id.

    A null source is treated as its own source, and null and empty texts have size 0. Identical rows
    are sampled the same number of times.
    """
    return apply_mix(docs, build_standard_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning doc_id, ids, n_tokens and the SHA-256 of the decoded ids.

    Null and empty texts produce no ids. Null and duplicate doc_ids pass through.
    """
    return encode_and_decode(docs, load_standard_vocabulary(spark)).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", anonymize),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the STAGES on the documents in `sf_dir`, and return the output of the last stage.

    Each stage is checkpointed as NAME.parquet in `out_dir`, which defaults to a new directory under
    the shared directory. Rerunning with the same `out_dir` skips completed stages, and raises
    ValueError if they were built from a different input.
    """
    folder = Folder(spark, resolve_output_dir(spark, out_dir))
    input_path = str(sf_dir).rstrip("/").encode()
    docs = read_table(spark, sf_dir, "documents")
    must_run = False
    for name, stage in STAGES:
        path = folder.child(f"{name}.parquet")
        marker = f"{name}.parquet/{_FINISHED}"
        recorded_input = folder.read(marker) if folder.has(marker) else b""
        if recorded_input not in (b"", input_path):
            raise ValueError(f"{path} was made from {recorded_input.decode()}")
        if must_run := must_run or not recorded_input:
            with table_scope(spark):
                writer = stage(spark, docs, sf_dir).write.mode("overwrite")
                with settings(spark, WRITE_SETTINGS):
                    writer.options(**PARQUET_OPTIONS).parquet(path)
            folder.mark(marker, input_path)
        docs = spark.read.parquet(path)
    return docs
