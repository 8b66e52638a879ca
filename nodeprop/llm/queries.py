"""Run each operator on a directory of tables and return a compact report per document or query.

Long outputs (texts, spans, token ids) are reported as digests, so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    crc32,
    lit,
    sha2,
    size,
    when,
)

from nodeprop.llm import personal_data, secret_scan
from nodeprop.llm.approximate_search import nearest_neighbors
from nodeprop.llm.bpe import Vocabulary, encode_and_decode
from nodeprop.llm.decontamination import find_contamination, index_corpus
from nodeprop.llm.exact_search import exact_top_k
from nodeprop.llm.frames import read_table, read_tokenizer_file, materialize
from nodeprop.llm.mixing import cyclic_weights, plan_mix
from nodeprop.llm.near_duplicates import group_near_duplicates
from nodeprop.llm.quality import fit_quality_rules, quality_score
from nodeprop.llm.spans import format_spans, sort_spans
from nodeprop.llm.spellers import (
    ByteLevelTokenizer,
    SentencePieceTokenizer,
    BaseTokenizer,
)
from nodeprop.llm.substrings import remove_repeated_passages
from nodeprop.llm.token_alignment import align_tokens, count_links, with_link_support
from nodeprop.llm.token_files import read_token_files, write_token_files
from nodeprop.llm.words import normalize_whitespace
from nodeprop.sources.workspace import resolve_output_dir

QUALITY_THRESHOLD = 0.3


def _sha256(value: Column) -> Column:
    return sha2(value, 256)


def _counts_by_kind(spans: Column, kinds) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")

    return [count_spans(kind).alias(f"n_{kind}") for kind in kinds]


def build_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights 5, 2, 1, a 150% word budget and at most two epochs."""
    return plan_mix(docs, cyclic_weights(docs, (5, 2, 1)), budget=1.5, max_epochs=2.0)


def load_standard_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    rank_file = read_tokenizer_file(spark, "byte_bpe_50k.tiktoken", tokenizer_dir)
    return Vocabulary.from_rank_file(rank_file)


def load_standard_tokenizers(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> tuple[BaseTokenizer, BaseTokenizer]:
    return (
        ByteLevelTokenizer(
            read_tokenizer_file(spark, "byte_bpe_50k.json", tokenizer_dir)
        ),
        SentencePieceTokenizer(
            read_tokenizer_file(spark, "piece_bpe_32k.model", tokenizer_dir)
        ),
    )


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% of doc_ids held out from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words removed as 20-word repeats and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents")
    deduplicated = remove_repeated_passages(docs.select("doc_id", "text"), min_words=20)
    text_digest = _sha256(normalize_whitespace(col("text"))).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", text_digest)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's group at 75% similarity of 5-word shingles, and whether it is kept."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words `build_standard_mix` samples from each document, including repeats."""
    plan = build_standard_mix(read_table(spark, data_dir, "documents"))
    n_sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "copies", "source"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base PII span counts and digest, and all spans sorted by kind and start."""
    with_spans = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    kinds = lit(list(personal_data.PII_KINDS))
    sorted_spans = sort_spans(
        col("spans"), lambda s: array_position(kinds, s["kind"]), lambda s: s["start"]
    )
    base_spans = F.filter("spans", lambda span: span["base"])
    return with_spans.withColumn("spans", sorted_spans).select(
        "doc_id",
        *_counts_by_kind(base_spans, ("email", "ip", "card", "phone")),
        _sha256(format_spans(base_spans)).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token files, then read them back and report each document's offset and checksum."""
    path = f"{resolve_output_dir(spark, out_dir)}/tokens"
    tokenizer_json = read_tokenizer_file(
        spark, "byte_bpe_50k.json", tokenizer_dir
    ).decode()
    write_token_files(
        read_table(spark, data_dir, "documents"), path, tokenizer_json, end_id=0
    )
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base-rule secret counts and digest, and all spans sorted by start."""
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base_spans = F.filter("spans", lambda span: span["kind"].isin(kinds))
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *_counts_by_kind(base_spans, kinds),
        _sha256(format_spans(base_spans)).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def exact_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors of every 50th vec_id by inner product, quantizing vectors to 1 / 256."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_top_k(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5, scale=256.0
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    vocabulary = load_standard_vocabulary(spark, tokenizer_dir)
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def approximate_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbors of every 20th vec_id by inner product, using tree search."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbors(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score, predicted label and whether it was held out."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    rules = fit_quality_rules(docs, labels.filter(~is_held_out()))
    score = quality_score(col("text"), rules).alias("score")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words in 10-gram benchmark matches, and the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(index_corpus(docs), benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's alignment between two tokenizers and the corpus frequency of its links."""
    docs = read_table(spark, data_dir, "documents")
    aligned = materialize(
        align_tokens(docs, *load_standard_tokenizers(spark, tokenizer_dir))
    )
    with_support = with_link_support(aligned, count_links(aligned), add_groups=True)
    digest = when(col("n_links") > 0, _sha256(col("groups"))).otherwise("")
    count_columns = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    return materialize(
        with_support.select("doc_id", *count_columns, digest.alias("groups_sha256"))
    )
