"""Compute per-edge attention weights from a saved model."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, greatest, posexplode

from nodeprop.functions.matrices import map_vectors
from nodeprop.models.architectures import Network, Weights
from nodeprop.models.blocks import Blocks
from nodeprop.models.layers import ATTENTION_SLOPE, message_step
from nodeprop.operators.skew import HotKeys, skew_join
from nodeprop.sources.workspace import checkpoint


def _leaky_relu(score: Column) -> Column:
    return greatest(score, ATTENTION_SLOPE * score)


def _softmax_numerator(head: int) -> Column:
    """Return exp(edge score - max score for its destination), times the edge's duplicate count."""
    src, max_src, dst = (
        col(f"{prefix}{head}") for prefix in ("source", "peak", "target")
    )
    return col("copies") * exp(_leaky_relu(src + dst) - _leaky_relu(max_src + dst))


def edge_attention(
    network: Network, weights: Weights, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return first-layer (head, src, dst, attention) for a network without labels or relations.

    Duplicate edges are merged and their attention is summed. Only two scalar scores per node and
    head are joined to the edges.
    """
    layer = network.layers()[0]

    def score_nodes(x):
        return message_step(Blocks(weights), layer, "conv0")(x)[0][
            :, layer.pooled_width :
        ]

    def per_head(prefix: str, make_column: Callable[[int], Column]) -> list[Column]:
        return [
            make_column(head).alias(f"{prefix}{head}") for head in range(layer.heads)
        ]

    scores = checkpoint(
        nodes.select("node_idx", map_vectors(col("x"), score_nodes).alias("s"))
    )
    node, s = col("node_idx"), col("s")
    src_scores = scores.select(node.alias("src"), *per_head("source", lambda k: s[k]))
    dst_scores = scores.select(
        node.alias("dst"), *per_head("target", lambda k: s[layer.heads + k])
    )

    edge_counts = checkpoint(
        edges.groupBy("src", "dst").agg(count("*").alias("copies"))
    )
    hot_keys = HotKeys(edge_counts, ["dst"])
    incoming = skew_join(edge_counts, src_scores, ["src"], profile=edge_counts)
    # Edge scores increase with the source score, so the max source score gives the softmax shift.
    max_scores = incoming.groupBy("dst").agg(
        *per_head("peak", lambda k: F.max(f"source{k}"))
    )
    scored = hot_keys.join(incoming, max_scores.join(dst_scores, "dst"))
    exp_scores = checkpoint(
        scored.select("src", "dst", *per_head("power", _softmax_numerator))
    )

    totals = exp_scores.groupBy("dst").agg(
        *per_head("total", lambda k: F.sum(f"power{k}"))
    )
    attention = array(*per_head("share", lambda k: col(f"power{k}") / col(f"total{k}")))
    by_head = posexplode(attention).alias("head", "attention")
    return (
        hot_keys.join(exp_scores, totals)
        .select("*", by_head)
        .select("head", "src", "dst", "attention")
    )
