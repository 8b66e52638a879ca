"""Run full-graph inference layer by layer, without sampling.

`nodes` has one row per paper with node_idx, the input vector `x` and, for networks that use labels,
the label `code`. Vectors are projected before they are sent, so only narrow rows are shuffled.
A scorer can take the `features` table in place of `x`, in which case it is shuffled only once, to
the tasks that project the vectors. The same applies to the `embeddings` of a single variant. In
those tasks, `scaling` converts them and any degrees in `nodes` into model inputs.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from nodeprop.functions.matrices import (
    list_array_to_matrix,
    pack_matrix,
    matrix_to_list_array,
    unpack_matrix,
)
from nodeprop.functions.vectors import empty_long_array
from nodeprop.models.architectures import Conv, Layer, Network, Weights
from nodeprop.models.blocks import Blocks
from nodeprop.models.layers import (
    branch_outputs,
    head_step,
    get_label_embeddings,
    message_step,
    self_terms_step,
    update,
)
from nodeprop.operators.features import InputScaling
from nodeprop.operators.graph import Graph
from nodeprop.operators.messages import TiledGraph
from nodeprop.operators.pooling import get_pooling

_SENDER_SCHEMA = "message binary, own binary, out_edges array<bigint>"


def _compute_local_terms(
    blocks: Blocks, layer: Layer, h: np.ndarray, n_sent: int
) -> np.ndarray:
    """Concatenate the self terms and the pooled messages of the relations after the first `n_sent`.

    Those relations have a single self-loop per node, so any pooling returns the node's own message.
    """
    loop_messages = (
        message_step(blocks, layer, block)(h)[0] for block in layer.conv_blocks[n_sent:]
    )
    self_terms, _ = self_terms_step(blocks, layer)(h)
    return np.hstack(
        [self_terms, *(message[:, : layer.pooled_width] for message in loop_messages)]
    )


def _collect_pooled_messages(
    layer: Layer, pooled: list[np.ndarray], local_terms: np.ndarray
) -> list[np.ndarray]:
    """Return `pooled`, appending the self-loop messages from `local_terms` if they were not sent."""
    has_all_relations = len(pooled) == len(layer.conv_blocks)
    return (
        pooled
        if has_all_relations
        else [*pooled, local_terms[:, -layer.pooled_width :]]
    )


def _build_sender_columns(
    blocks: Blocks, layer: Layer, h: np.ndarray, out_edges: pa.Array, n_sent: int
) -> dict:
    """Build the input columns of `layer` from the node representations `h`.

    In residual layers the self terms include `h`, so only `h` is stored in `own` and the remaining
    terms are computed after the shuffle.
    """
    messages = [
        message_step(blocks, layer, block)(h)[0] for block in layer.conv_blocks[:n_sent]
    ]
    if layer.out_degree_power:
        degree_norm = list_array_to_matrix(out_edges) ** -layer.out_degree_power
        messages = [
            message * degree_norm[:, [relation]]
            for relation, message in enumerate(messages)
        ]
    local_terms = (
        h if layer.residual else _compute_local_terms(blocks, layer, h, n_sent)
    )
    return {
        "message": pack_matrix(np.hstack(messages)),
        "own": pack_matrix(local_terms),
        "out_edges": out_edges,
    }


def _build_first_sender_columns(
    network: Network,
    weights: Weights,
    n_sent: int,
    batch: pa.RecordBatch,
    scaling: InputScaling | None = None,
) -> dict:
    h = (
        list_array_to_matrix(batch["x"])
        if scaling is None
        else scaling.inputs_of(batch)
    )
    if network.sees_labels:
        h = np.hstack(
            [h, get_label_embeddings(network, weights)[batch["code"].to_numpy()]]
        )
    return _build_sender_columns(
        Blocks(weights), network.layers()[0], h, batch["out_edges"], n_sent
    )


def with_edge_counts(nodes: DataFrame, graph: Graph, network: Network) -> DataFrame:
    """Add `out_edges` and `in_edges`, which are empty unless the network normalizes by degree."""
    if network.conv == Conv.NORMALIZED:
        return graph.with_edge_counts(nodes)
    return nodes.withColumns(
        {"out_edges": empty_long_array(), "in_edges": empty_long_array()}
    )


def project_inputs(
    network: Network,
    weights: Weights,
    graph: Graph,
    nodes: DataFrame,
    *extra_cols: str,
    n_sent: int | None = None,
) -> DataFrame:
    """Return each node's first-layer `message` and `own` terms, edge counts and `extra_cols`.

    The message covers the first `n_sent` relations, or all of them by default.
    """
    passthrough_cols = ["node_idx", "in_edges", *extra_cols]

    def project_batches(batches):
        for batch in batches:
            sender_cols = _build_first_sender_columns(
                network, weights, n_sent or network.n_relations, batch
            )
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_cols} | sender_cols
            )

    required_cols = dict.fromkeys(
        [*passthrough_cols, "x", "out_edges"] + ["code"] * network.sees_labels
    )
    nodes_with_counts = with_edge_counts(nodes, graph, network).select(*required_cols)
    passthrough_schema = (
        nodes_with_counts.select(*passthrough_cols).schema.toNullable().toDDL()
    )
    return nodes_with_counts.mapInArrow(
        project_batches, f"{passthrough_schema}, {_SENDER_SCHEMA}"
    )


class GraphScorer:
    """Runs inference for one network on a prepared graph, reusable across weights and inputs.

    If `targets` is given, the last layer is computed only for nodes matching that condition.
    Messages of the graph's self-loop relation are computed locally rather than sent along edges.
    """

    def __init__(self, network: Network, graph: Graph, targets: Column | None = None):
        self.network, self.graph = network, graph
        message_bytes = 8 * max(layer.message_width for layer in network.layers())
        message_graph = graph.without_loop_relation()
        self._n_sent = message_graph.n_relations
        self._tiled = TiledGraph(
            message_graph, message_bytes, targets, 4 * network.n_inputs
        )

    def _exchanges(
        self,
        weights: Weights,
        nodes: DataFrame,
        features: DataFrame | None,
        embeddings: DataFrame | None,
        scaling: InputScaling | None,
        steps: list,
        schema: str,
        to_targets: bool = False,
    ) -> DataFrame:
        network = self.network
        first_layer = self.network.layers()[0]
        n_sent = self._n_sent
        if features is None:
            input_df = project_inputs(
                network, weights, self.graph, nodes, n_sent=n_sent
            )
            input_df = input_df.drop("in_edges")
            prepare_fn = None
        else:
            required_cols = ["node_idx", "out_edges"] + ["code"] * network.sees_labels
            if embeddings is not None:
                required_cols += ["out_deg", "in_deg"]
            nodes_with_counts = with_edge_counts(nodes, self.graph, network).select(
                *required_cols
            )
            input_df = self._tiled.with_features(
                nodes_with_counts, features, embeddings
            )
            prepare_fn = partial(
                _build_first_sender_columns, network, weights, n_sent, scaling=scaling
            )
        has_self_terms = first_layer.conv == Conv.MEAN or first_layer.n_mapped > 0
        has_local_terms = has_self_terms or n_sent < network.n_relations
        return self._tiled.exchanges(
            input_df, steps, schema, to_targets, prepare_fn, has_local_terms
        )

    def logits(
        self,
        weights: Weights,
        nodes: DataFrame,
        features: DataFrame | None = None,
        embeddings: DataFrame | None = None,
        scaling: InputScaling | None = None,
    ) -> DataFrame:
        """Return (node_idx, logits) for the target nodes."""
        network = self.network
        layers = network.layers()

        def make_update_fn(layer: Layer):
            def update_nodes(node_batch, pooled):
                blocks = Blocks(weights)
                local_terms = unpack_matrix(node_batch["own"])
                if layer.residual:
                    local_terms = _compute_local_terms(
                        blocks, layer, local_terms, len(pooled)
                    )
                h, _ = update(
                    blocks,
                    layer,
                    _collect_pooled_messages(layer, pooled, local_terms),
                    local_terms,
                )
                if layer == layers[-1]:
                    return {
                        "logits": matrix_to_list_array(head_step(blocks, network)(h)[0])
                    }
                return _build_sender_columns(
                    blocks,
                    layers[layer.index + 1],
                    h,
                    node_batch["out_edges"],
                    len(pooled),
                )

            return update_nodes

        steps = [(get_pooling(layer), make_update_fn(layer)) for layer in layers]
        inputs = nodes, features, embeddings, scaling
        return self._exchanges(
            weights, *inputs, steps, "logits array<double>", to_targets=True
        )

    def first_convolution(
        self,
        weights: Weights,
        nodes: DataFrame,
        column_fns: dict[str, Callable],
        features: DataFrame | None = None,
        embeddings: DataFrame | None = None,
        scaling: InputScaling | None = None,
    ) -> DataFrame:
        """Compute vector columns for all papers from the first convolution's outputs.

        Each function in `column_fns` receives the outputs with shape [paper, branch, width].
        """
        layer = self.network.layers()[0]

        def compute_columns(node_batch, pooled):
            local_terms = unpack_matrix(node_batch["own"])
            branches = branch_outputs(
                Blocks(weights),
                layer,
                _collect_pooled_messages(layer, pooled, local_terms),
                local_terms,
            )
            return {
                name: matrix_to_list_array(fn(branches))
                for name, fn in column_fns.items()
            }

        schema = ", ".join(f"{name} array<double>" for name in column_fns)
        steps = [(get_pooling(layer), compute_columns)]
        return self._exchanges(
            weights, nodes, features, embeddings, scaling, steps, schema
        )
