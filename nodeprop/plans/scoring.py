"""Jobs that run inference on the graph with a saved model."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from nodeprop.domain import VARIANTS
from nodeprop.functions.labels import in_split, encode_label, is_labelled_in_split
from nodeprop.functions.vectors import argmax, cross_entropy
from nodeprop.models.architectures import (
    Network,
    Weights,
    get_network,
    uses_structural_features,
)
from nodeprop.operators.features import (
    InputScaling,
    assemble_inputs,
    fit_scaling,
    with_features,
)
from nodeprop.operators.inference import GraphScorer
from nodeprop.operators.sampling import (
    TRAINING_FANOUTS,
    NeighborSampler,
    get_scoring_config,
)
from nodeprop.operators.splits import assign_shuffled_batches
from nodeprop.operators.subgraphs import block_outputs, sampled_logits
from nodeprop.plans.batches import TRAIN_BATCH
from nodeprop.plans.features import load_raw_inputs
from nodeprop.plans.graph import citation_degrees, load_graph
from nodeprop.session import run_concurrently
from nodeprop.sources.checkpoints import restore_weights
from nodeprop.sources.stores import logits_store, publish_logits
from nodeprop.sources.tables import Tables
from nodeprop.sources.workspace import checkpoint, resolve_output_dir


def load_model(tables: Tables, model: str) -> tuple[Network, Weights]:
    network = get_network(model)
    return network, restore_weights(tables.model_params, network)


def load_network_inputs(
    tables: Tables, network: Network, *visible_splits: str
) -> DataFrame:
    """Load network inputs as (node_idx, x, code), masking labels outside `visible_splits`."""
    if uses_structural_features(network.name):
        papers = assemble_inputs(load_raw_inputs(tables))
    else:
        papers = with_features(tables.papers, tables.features)
    return papers.select(
        "node_idx",
        "x",
        encode_label(is_labelled_in_split(*visible_splits)).alias("code"),
    )


def load_scorer_inputs(
    tables: Tables, network: Network, *visible_splits: str
) -> tuple[DataFrame, DataFrame, DataFrame | None, InputScaling | None]:
    """Load (nodes, features, embeddings, scaling) for a `GraphScorer`.

    These are the same inputs as `load_network_inputs`, before they are assembled.
    """
    label_code = encode_label(is_labelled_in_split(*visible_splits)).alias("code")
    nodes = tables.papers.select("node_idx", label_code)
    if not uses_structural_features(network.name):
        return nodes, tables.features, None, None
    embeddings = tables.embeddings.filter(col("variant") == VARIANTS[0])
    scaling = fit_scaling(nodes, tables.features, embeddings)
    return (
        nodes.join(citation_degrees(tables), "node_idx"),
        tables.features,
        embeddings,
        scaling,
    )


def _publish(
    spark: SparkSession, out_dir: str | None, run_name: str, scores: DataFrame
) -> DataFrame:
    """Write the scores to the logits store as float32 and return them in full precision."""
    scores = checkpoint(scores)
    publish_logits(
        logits_store(spark, resolve_output_dir(spark, out_dir)), run_name, scores
    )
    return scores


def _compute_exact_logits(
    tables: Tables, model: str, targets: Column, *visible_splits: str
) -> DataFrame:
    network, weights = load_model(tables, model)
    scorer, inputs = run_concurrently(
        tables.spark,
        lambda: GraphScorer(network, load_graph(tables, network.relations), targets),
        lambda: load_scorer_inputs(tables, network, *visible_splits),
    )
    return scorer.logits(weights, *inputs)


def score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    model: str,
    params_dir: str | None = None,
    clusters_dir: str | None = None,
) -> DataFrame:
    """Score the test papers on the full graph, using train and val labels as inputs.

    Scores are published with `model` as the run name. `params_dir` overrides the directory of the
    model_params table. `clusters_dir` is the output of `partition_graph`; passing it reduces the
    number of vectors shuffled without changing the scores.
    """
    tables = Tables(
        spark, data_dir, model_params=params_dir, node_clusters=clusters_dir
    )
    logits = _compute_exact_logits(tables, model, in_split("test"), "train", "val")
    return _publish(spark, out_dir, model, logits)


def score_sampled(
    spark: SparkSession, data_dir: str, out_dir: str | None, model: str, seed: int = 0
) -> DataFrame:
    """Score the test papers on sampled neighbourhoods; `is_exact` means no edge was dropped."""
    tables = Tables(spark, data_dir)
    network, weights = load_model(tables, model)
    sampler, inputs = run_concurrently(
        spark,
        lambda: NeighborSampler(load_graph(tables, network.relations), seed),
        lambda: load_network_inputs(tables, network, "train", "val"),
    )
    fanouts, batch_size = get_scoring_config(network.n_layers)
    test_papers = tables.papers.filter(in_split("test"))
    logits = sampled_logits(
        network, weights, sampler, inputs, test_papers, fanouts, batch_size
    )
    inexact_nodes = sampler.affected_nodes(fanouts).withColumn("is_exact", lit(False))
    flagged = logits.join(inexact_nodes, "node_idx", "left").fillna({"is_exact": True})
    scores = flagged.select("node_idx", "is_exact", "logits")
    return _publish(spark, out_dir, f"{model}_sampled", scores)


def validate_checkpoint(
    spark: SparkSession, data_dir: str, model: str = "label_sage"
) -> DataFrame:
    """Compute validation cross-entropy and accuracy, with only train labels as model inputs."""
    tables = Tables(spark, data_dir)
    val_papers = tables.papers.filter(is_labelled_in_split("val"))
    scored = _compute_exact_logits(
        tables, model, is_labelled_in_split("val"), "train"
    ).join(val_papers, "node_idx")
    logits, label = col("logits"), col("label")
    return scored.agg(
        count("*").alias("n_papers"),
        avg(cross_entropy(logits, label)).alias("loss"),
        avg((argmax(logits) == label).cast("int")).alias("accuracy"),
    )


def conv_on_train_blocks(
    spark: SparkSession,
    data_dir: str,
    model: str = "label_conv",
    batch_size: int = TRAIN_BATCH,
    seed: int = 0,
) -> DataFrame:
    """Compute a saved degree-normalized network's layer outputs for one sampled training epoch.

    Degrees are computed within each sampled block, and each batch uses only the train labels of
    other batches. Each row lists its sampled `sources` so that its output `h` can be reproduced.
    """
    tables = Tables(spark, data_dir)
    network, weights = load_model(tables, model)
    train_papers = tables.papers.filter(is_labelled_in_split("train")).select(
        "node_idx"
    )
    sampler, inputs, batches = run_concurrently(
        spark,
        lambda: NeighborSampler(load_graph(tables, network.relations), seed),
        lambda: load_network_inputs(tables, network, "train"),
        lambda: checkpoint(
            assign_shuffled_batches(train_papers, batch_size, range(1), seed)
        ),
    )
    block_network = replace(network, block_degrees=True)
    return block_outputs(
        block_network, weights, sampler, inputs, batches, TRAINING_FANOUTS
    )


def score_label_sage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score with the label-aware GraphSAGE network."""
    return score(spark, data_dir, out_dir, "label_sage")


def score_label_conv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score with the label-aware graph convolutional network (GCN)."""
    return score(spark, data_dir, out_dir, "label_conv")


def score_label_attn(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score with the label-aware two-head attention network."""
    return score(spark, data_dir, out_dir, "label_attn")


def score_plain_sage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score with the GraphSAGE network that has no label inputs."""
    return score(spark, data_dir, out_dir, "plain_sage")


def score_plain_conv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score with the GCN that has no label inputs."""
    return score(spark, data_dir, out_dir, "plain_conv")


def score_plain_attn(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score with the attention network that concatenates its heads and has no label inputs."""
    return score(spark, data_dir, out_dir, "plain_attn")


def score_relation_sage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score with the GraphSAGE network that weights each relation's neighbour mean separately."""
    return score(spark, data_dir, out_dir, "relation_sage")


def score_relation_conv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score with the network that has a GCN layer per citation direction."""
    return score(spark, data_dir, out_dir, "relation_conv")


def score_relation_attn(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score with the network that applies attention both within and across relations."""
    return score(spark, data_dir, out_dir, "relation_attn")


def score_label_sage_sampled(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score with the label-aware GraphSAGE network, sampling with a fanout of 50 per layer."""
    return score_sampled(spark, data_dir, out_dir, "label_sage")
