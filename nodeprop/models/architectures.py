"""Declarative configurations of the nine GNN architectures and their parameter shapes."""

import math
from dataclasses import dataclass, replace
from enum import StrEnum

import numpy as np

from nodeprop.domain import (
    EMBEDDING_WIDTH,
    FEATURE_WIDTH,
    HIDDEN_LABEL_CODE,
    N_CLASSES,
    RELATIONS,
)

Weights = dict[str, np.ndarray]
Shapes = dict[str, tuple[int, ...]]

LABEL_WIDTH = 64
N_LABEL_CODES = N_CLASSES + 1

# Text features, structural embedding, out-degree and in-degree.
ASSEMBLED_WIDTH = FEATURE_WIDTH + EMBEDDING_WIDTH + 2

# Ways to merge the outputs of a layer's heads or relations. `mix` is a softmax-weighted sum.
MERGE_MODES = ("mean", "sum", "max", "min", "concat", "mix")

ACTIVATIONS = ("relu", "elu", "leaky_relu", "silu", "tanh")

# Exponents for degree normalization: each message is divided by the source's out-degree and the
# destination's in-degree, raised to these powers.
DEGREE_POWERS = {
    "both": (0.5, 0.5),
    "left": (1.0, 0.0),
    "right": (0.0, 1.0),
    "none": (0.0, 0.0),
}


class Conv(StrEnum):
    MEAN = "mean"  # Hamilton et al., 2017
    NORMALIZED = "normalized"  # Kipf and Welling, 2017
    ATTENTION = "attention"  # Velickovic et al., 2018


def is_norm_statistic(tensor_name: str) -> bool:
    """Return whether a tensor is a batch norm statistic, which is tracked rather than learned."""
    return tensor_name.endswith((".mean", ".var"))


def _linear_shapes(block: str, n_out: int, n_in: int) -> Shapes:
    return {f"{block}.weight": (n_out, n_in), f"{block}.bias": (n_out,)}


def _norm_shapes(block: str, width: int) -> Shapes:
    return {f"{block}.{name}": (width,) for name in ("scale", "shift", "mean", "var")}


@dataclass(frozen=True)
class Layer:
    """Configuration of one layer: convolution, branch merge, dense mapping, residual, activation.

    A branch is one head of one relation. The mapping block takes the merged branches concatenated
    with `n_mapped` input columns, and is omitted when `n_mapped` is 0.
    """

    index: int
    conv: Conv
    relations: tuple[str, ...]
    heads: int
    n_in: int
    branch_width: int
    activates_branches: bool
    merge: str
    n_mapped: int
    residual: bool
    gated: bool
    activates_output: bool
    activation: str
    normalization: str
    dropout: float
    feature_dropout: float
    attention_dropout: float

    @property
    def conv_blocks(self) -> list[str]:
        return [f"conv{self.index}.{rel}" for rel in self.relations] or [
            f"conv{self.index}"
        ]

    @property
    def gate_block(self) -> str:
        return "gate" if self.index == 1 else f"gate{self.index}"

    @property
    def n_branches(self) -> int:
        return self.heads * len(self.conv_blocks)

    @property
    def pooled_width(self) -> int:
        return self.heads * self.branch_width

    @property
    def message_width(self) -> int:
        return self.pooled_width + (
            2 * self.heads if self.conv == Conv.ATTENTION else 0
        )

    @property
    def n_out(self) -> int:
        return self.branch_width * (self.n_branches if self.merge == "concat" else 1)

    @property
    def out_degree_power(self) -> float:
        """The exponent p in the edge weight 1 / (src_out_degree ** p * dst_in_degree ** q)."""
        return DEGREE_POWERS[self.normalization][0]

    @property
    def in_degree_power(self) -> float:
        return DEGREE_POWERS[self.normalization][1]

    def shapes(self) -> Shapes:
        width = self.branch_width
        n_in = self.n_in
        heads = self.heads
        conv = {
            Conv.MEAN: {
                "self_weight": (width, n_in),
                "neigh_weight": (width, n_in),
                "bias": (width,),
            },
            Conv.NORMALIZED: {"weight": (width, n_in), "bias": (width,)},
            Conv.ATTENTION: {
                "weight": (heads, width, n_in),
                **dict.fromkeys(("attn_src", "attn_dst", "bias"), (heads, width)),
            },
        }[self.conv]
        shapes = {
            f"{block}.{name}": conv[name] for block in self.conv_blocks for name in conv
        }
        if self.merge == "mix":
            shapes |= _linear_shapes(f"mix{self.index}", 1, width)
        if self.n_mapped:
            shapes |= _linear_shapes(
                f"map{self.index}", self.n_out, self.n_out + self.n_mapped
            )
            shapes |= _norm_shapes(f"map{self.index}", self.n_out)
        if self.gated:
            shapes |= _linear_shapes(self.gate_block, 1, self.n_out)
        return shapes


@dataclass(frozen=True)
class Network:
    """A stack of graph layers followed by a dense head that outputs class logits.

    * `sees_labels`: append a learned embedding of each node's label code to its features (Shi et
      al., arXiv:2009.03509). `limits_labels` clips the embeddings to a maximum norm of 1, and
      `hidden_code` is the code of a masked label.
    * `relations`, `heads`: each layer computes one branch per relation and head. With
      `activates_branches`, `activation` is applied to each branch before they are combined
      according to `merge`. `heads` holds either one count for all layers or one per layer.
    * `normalization`: selects the DEGREE_POWERS of a normalized sum. Sampled edges use full-graph
      degrees or, with `block_degrees`, degrees over the mini-batch's edges in that layer.
    * `maps_input`: apply a dense block to the merged branches concatenated with the layer input.
      In the first layer, that input includes the label embedding only if `maps_labels` is set.
    * `gated`: scale the output by a learned gate before the residual connection. Residual
      connections start at the second layer, with or without a gate.
    * `activates_between`, `dropout`: applied between layers. In attention layers,
      `feature_dropout` applies to the inputs and `attention_dropout` to the attention weights.
    * `head_norm`, `residual_head`: start the head with batch normalization, and use two scaled
      residual blocks instead of one plain block, respectively.
    """

    name: str
    conv: Conv
    n_inputs: int = FEATURE_WIDTH
    hidden: int = 64
    n_layers: int = 2
    sees_labels: bool = True
    limits_labels: bool = True
    hidden_code: int = HIDDEN_LABEL_CODE
    relations: tuple[str, ...] = ()
    heads: tuple[int, ...] = (1,)
    normalization: str = "both"
    block_degrees: bool = False
    activation: str = "relu"
    activates_branches: bool = False
    merge: str = "mean"
    maps_input: bool = False
    maps_labels: bool = True
    gated: bool = True
    activates_between: bool = True
    dropout: float = 0.0
    feature_dropout: float = 0.0
    attention_dropout: float = 0.0
    head_norm: bool = True
    residual_head: bool = True

    def __post_init__(self):
        if self.merge not in MERGE_MODES:
            raise ValueError(
                f"unknown merge {self.merge!r}; choose from {', '.join(MERGE_MODES)}"
            )
        if min(self.n_inputs, self.hidden, self.n_layers, *self.heads) < 1:
            raise ValueError("inputs, hidden width, layers and heads must be positive")
        if self.normalization not in DEGREE_POWERS:
            raise ValueError(f"choose a normalization from {', '.join(DEGREE_POWERS)}")
        if self.block_degrees and self.conv != Conv.NORMALIZED:
            raise ValueError("only a normalized sum counts degrees")
        if self.activation not in ACTIVATIONS:
            raise ValueError(f"choose an activation from {', '.join(ACTIVATIONS)}")
        if len(self.heads) not in (1, self.n_layers):
            raise ValueError("give one number of heads, or one for each layer")
        if max(self.heads) > 1 and self.conv != Conv.ATTENTION:
            raise ValueError("only attention layers have several heads")
        rates = self.dropout, self.feature_dropout, self.attention_dropout
        if not 0 <= min(rates) <= max(rates) < 1:
            raise ValueError("a dropout rate must be at least 0 and below 1")
        if any(layer.residual and layer.n_out != layer.n_in for layer in self.layers()):
            raise ValueError(
                "a layer that adds its input must be as wide as the one before"
            )

    @property
    def n_relations(self) -> int:
        """The number of relations, which is 1 for a homogeneous graph."""
        return max(len(self.relations), 1)

    def layers(self) -> list[Layer]:
        layers = []
        n_in = self.n_inputs + (LABEL_WIDTH if self.sees_labels else 0)
        for index in range(self.n_layers):
            is_last = index == self.n_layers - 1
            # The last layer averages its heads instead of concatenating them, which reduces the
            # output width.
            averages_heads = is_last and self.merge == "concat" and not self.relations
            n_concatenated = self.n_relations if self.merge == "concat" else 1
            n_mapped = n_in if index or self.maps_labels else self.n_inputs
            residual = index > 0 and not averages_heads
            layer = Layer(
                index=index,
                conv=self.conv,
                relations=self.relations,
                heads=self.heads[index % len(self.heads)],
                n_in=n_in,
                branch_width=self.hidden // n_concatenated,
                activates_branches=self.activates_branches,
                merge="mean" if averages_heads else self.merge,
                n_mapped=n_mapped if self.maps_input else 0,
                residual=residual,
                gated=residual and self.gated,
                activates_output=self.activates_between and not is_last,
                activation=self.activation,
                normalization=(
                    self.normalization if self.conv == Conv.NORMALIZED else "right"
                ),
                dropout=0.0 if is_last else self.dropout,
                feature_dropout=self.feature_dropout,
                attention_dropout=self.attention_dropout,
            )
            layers.append(layer)
            n_in = layer.n_out
        return layers

    def shapes(self) -> Shapes:
        layers = self.layers()
        width = layers[-1].n_out
        shapes = {"label_emb": (N_LABEL_CODES, LABEL_WIDTH)} if self.sees_labels else {}
        for layer in layers:
            shapes |= layer.shapes()
        if self.head_norm:
            shapes |= _norm_shapes("norm", width)
        for block in ("mlp1", "mlp2") if self.residual_head else ("mlp1",):
            shapes |= _linear_shapes(block, width, width) | _norm_shapes(block, width)
        return shapes | _linear_shapes("project", N_CLASSES, width)

    def fresh_weights(self, seed: int = 0) -> Weights:
        """Initialize small uniform weights, zero biases and identity normalizations."""
        rng = np.random.default_rng(seed)
        weights = {}
        for tensor_name, shape in self.shapes().items():
            if tensor_name.endswith((".scale", ".var")):
                weights[tensor_name] = np.ones(shape, np.float32)
            elif tensor_name.endswith((".bias", ".shift", ".mean")):
                weights[tensor_name] = np.zeros(shape, np.float32)
            else:
                bound = 1 / math.sqrt(shape[-1])
                weights[tensor_name] = rng.uniform(-bound, bound, shape).astype(
                    np.float32
                )
        return weights


NETWORKS = {
    network.name: network
    for network in (
        Network("label_sage", Conv.MEAN, ASSEMBLED_WIDTH, dropout=0.1),
        Network(
            "label_conv",
            Conv.NORMALIZED,
            ASSEMBLED_WIDTH,
            activates_branches=True,
            maps_input=True,
            dropout=0.1,
        ),
        Network(
            "label_attn",
            Conv.ATTENTION,
            ASSEMBLED_WIDTH,
            limits_labels=False,
            heads=(2,),
            activates_branches=True,
            maps_input=True,
            activates_between=False,
            residual_head=False,
        ),
        Network("plain_sage", Conv.MEAN, sees_labels=False, dropout=0.1),
        Network(
            "plain_conv",
            Conv.NORMALIZED,
            sees_labels=False,
            activates_branches=True,
            dropout=0.1,
        ),
        Network(
            "plain_attn",
            Conv.ATTENTION,
            sees_labels=False,
            heads=(2,),
            activates_branches=True,
            merge="concat",
            activates_between=False,
        ),
        Network(
            "relation_sage",
            Conv.MEAN,
            relations=RELATIONS,
            merge="mix",
            head_norm=False,
        ),
        Network(
            "relation_conv",
            Conv.NORMALIZED,
            relations=("cite", "cite_by"),
            merge="concat",
            maps_input=True,
            maps_labels=False,
            gated=False,
            activates_between=False,
            dropout=0.1,
            head_norm=False,
            residual_head=False,
        ),
        Network(
            "relation_attn",
            Conv.ATTENTION,
            relations=RELATIONS,
            merge="mix",
            maps_input=True,
            activates_between=False,
            feature_dropout=0.2,
            attention_dropout=0.2,
            head_norm=False,
        ),
    )
}


def uses_structural_features(name: str) -> bool:
    """Return whether a network takes a structural embedding and degrees besides text features."""
    return get_network(name).n_inputs == ASSEMBLED_WIDTH


def get_network(name: str, **overrides) -> Network:
    """Look up a network in NETWORKS by name and apply any field overrides."""
    if name not in NETWORKS:
        raise ValueError(f"unknown model {name!r}; choose from {', '.join(NETWORKS)}")
    return replace(NETWORKS[name], **overrides)
