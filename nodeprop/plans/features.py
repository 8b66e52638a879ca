"""Jobs that build model inputs from text features, embeddings and degrees."""

import logging
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    inline,
    lit,
    size,
    struct,
    when,
)

from nodeprop.domain import EMBEDDING_WIDTH, VARIANTS
from nodeprop.functions.labels import is_labelled, encode_label, is_labelled_in_split
from nodeprop.functions.matrices import matrix_to_list_array
from nodeprop.functions.vectors import coalesce_to_zeros
from nodeprop.models.architectures import N_LABEL_CODES, get_network
from nodeprop.models.layers import get_label_embeddings
from nodeprop.operators import features
from nodeprop.operators.features import N_COMPONENTS
from nodeprop.operators.splits import mask_columns
from nodeprop.plans.graph import citation_degrees
from nodeprop.sources.checkpoints import restore_weights
from nodeprop.sources.stores import write_table
from nodeprop.sources.tables import Tables
from nodeprop.sources.workspace import resolve_output_dir

logger = logging.getLogger(__name__)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each dimension of the valid text features to mean 0 and population stddev 1."""
    valid_df = features.usable_features(Tables(spark, data_dir).features)
    return valid_df.select(
        "node_idx", features.standardize_vector(valid_df, col("feat")).alias("x")
    )


def pca_reduce_features(
    spark: SparkSession, data_dir: str, n_components: int = N_COMPONENTS
) -> DataFrame:
    """Project the valid text features onto their top principal components."""
    valid_df = features.usable_features(Tables(spark, data_dir).features)
    reduced = features.project_pca(valid_df, col("feat"), n_components)
    return valid_df.select("node_idx", reduced.alias("x"))


def pca_explained_variance(
    spark: SparkSession, data_dir: str, n_components: int = N_COMPONENTS
) -> DataFrame:
    """Return the explained variance of each top component; empty if the total variance is zero."""
    valid_df = features.usable_features(Tables(spark, data_dir).features)
    pca = features.fit_pca(valid_df, col("feat"))
    variances = pca[1] if pca and pca[1].any() else np.empty(0)
    variance_ratios = (variances / variances.sum())[:n_components]
    report = {
        "component": np.arange(1, len(variance_ratios) + 1, dtype=np.int32),
        "variance": variances[:n_components],
        "share": variance_ratios,
        "cumulative_share": variance_ratios.cumsum(),
    }
    return spark.createDataFrame(pa.table(report))


def select_embedding_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper's embedding for every value of the loader's embedding option."""
    tables = Tables(spark, data_dir)
    choices = [
        struct(
            lit(choice).alias("choice"),
            lit(features.resolve_variant_name(choice)).alias("variant"),
        )
        for choice in range(1, len(VARIANTS) + 1)
    ]
    paper_variants = tables.papers.select("node_idx", inline(array(*choices)))
    valid_embeddings = features.filter_valid_embeddings(tables.embeddings)
    emb = col("emb")
    return features.join_vectors(
        paper_variants, valid_embeddings, ["node_idx", "variant"]
    ).select(
        "choice",
        "node_idx",
        "variant",
        emb.isNotNull().alias("found"),
        coalesce_to_zeros(emb, EMBEDDING_WIDTH).alias("emb"),
    )


def load_raw_inputs(
    tables: Tables,
    variants: Sequence[str] = VARIANTS[:1],
    embedding_width: int = EMBEDDING_WIDTH,
) -> DataFrame:
    """Load the papers with their raw text features `x`, embedding `emb` and degrees."""
    papers = tables.papers.join(citation_degrees(tables), "node_idx")
    papers = features.with_features(papers, tables.features)
    return features.with_embeddings(
        papers, tables.embeddings, variants, embedding_width
    )


def _cast_to_float(df: DataFrame) -> DataFrame:
    return df.withColumn("x", col("x").cast("array<float>"))


def assemble_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    variant: str | None = VARIANTS[0],
) -> DataFrame:
    """Write each paper's inputs (scaled features and embedding, degrees), label and masks.

    The embedding is omitted if `variant` is None.
    """
    output_metrics = Observation()
    graph_metrics = Observation()
    raw_inputs = load_raw_inputs(Tables(spark, data_dir), [variant] if variant else [])
    raw_inputs = raw_inputs.observe(graph_metrics, F.sum("out_deg").alias("citations"))
    masks = mask_columns()
    assembled = _cast_to_float(features.assemble_inputs(raw_inputs)).select(
        "node_idx",
        "x",
        when(is_labelled(), col("label")).alias("label"),
        *(mask.alias(name) for name, mask in masks.items()),
    )
    observed = assembled.observe(
        output_metrics,
        count("*").alias("papers"),
        F.max(size("x")).alias("inputs"),
        *(F.sum(name).alias(name.removesuffix("_mask")) for name in masks),
    )
    output_df = write_table(
        observed, f"{resolve_output_dir(spark, out_dir)}/assembled_features.parquet"
    )
    logger.info("assembled %s", graph_metrics.get | output_metrics.get)
    return output_df


def assemble_features_scaled_first(
    spark: SparkSession,
    data_dir: str,
    variant: str = VARIANTS[0],
    n_components: int | None = None,
) -> DataFrame:
    """Assemble inputs by scaling text features, then appending degrees and the raw embedding."""
    raw_inputs = load_raw_inputs(Tables(spark, data_dir), [variant])
    return _cast_to_float(
        features.assemble_inputs_scaled_first(raw_inputs, n_components)
    ).select("node_idx", "x")


def assemble_features_reduced(
    spark: SparkSession,
    data_dir: str,
    variant: str = VARIANTS[0],
    n_components: int = N_COMPONENTS,
) -> DataFrame:
    """Assemble inputs with the text features reduced to their top principal components."""
    raw_inputs = load_raw_inputs(Tables(spark, data_dir), [variant])
    return _cast_to_float(features.assemble_inputs(raw_inputs, n_components)).select(
        "node_idx", "x"
    )


def append_label_embedding(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = ("label_sage", "label_attn"),
) -> DataFrame:
    """For each model, append the embedding of a paper's train label to its text features."""
    tables = Tables(spark, data_dir)
    networks = [get_network(model) for model in models]
    embeddings = [
        get_label_embeddings(net, restore_weights(tables.model_params, net))
        for net in networks
    ]
    embedding_lookup = {
        "model_name": np.repeat(models, N_LABEL_CODES),
        "code": np.tile(np.arange(N_LABEL_CODES, dtype=np.int32), len(models)),
        "vector": matrix_to_list_array(np.vstack(embeddings)),
    }
    label_codes = tables.papers.select(
        "node_idx", encode_label(is_labelled_in_split("train")).alias("code")
    )
    return (
        features.with_features(label_codes, tables.features)
        .join(broadcast(spark.createDataFrame(pa.table(embedding_lookup))), "code")
        .select("model_name", "node_idx", "code", concat("x", "vector").alias("h"))
    )
