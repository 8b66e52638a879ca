"""Message-passing layers, split into the stages before and after neighbour aggregation.

Each node's vector yields one message per relation (`message_step`) and the node's self terms
(`self_terms_step`). Spark aggregates the messages by destination, and `update` combines the pooled
messages and self terms into the node's next vector. See `blocks` for the step interface and its
backward functions.
"""

import numpy as np

from nodeprop.functions.segments import LocalEdges
from nodeprop.models.architectures import Conv, Layer, Network, Weights
from nodeprop.models.blocks import (
    ACTIVATION_STEPS,
    ALL_ROWS,
    Blocks,
    Step,
    chain,
    elu,
    residual,
)

ATTENTION_SLOPE = 0.2

# Each of the head's two residual blocks is scaled by this factor raised to the block's depth.
RESIDUAL_DECAY = 0.618


def get_label_embeddings(network: Network, weights: Weights) -> np.ndarray:
    """Return the label embedding table, with row norms clipped to 1 if `limits_labels` is set."""
    embeddings = weights["label_emb"]
    if network.limits_labels:
        return embeddings / np.maximum(
            np.linalg.norm(embeddings, axis=1, keepdims=True), 1
        )
    return embeddings


def message_step(
    blocks: Blocks, layer: Layer, block: str, learned: slice = ALL_ROWS
) -> Step:
    """Project inputs to messages for `block`. Attention appends source and destination scores."""
    weight_name = "neigh_weight" if layer.conv == Conv.MEAN else "weight"
    project = blocks.linear(f"{block}.{weight_name}", learned=learned)
    attn_names = f"{block}.attn_src", f"{block}.attn_dst"

    def append_scores(z):
        heads = z.reshape(len(z), layer.heads, -1)
        scores = [
            np.einsum("nhd,hd->nh", heads, blocks.weights[name]) for name in attn_names
        ]

        def backward(grad):
            grad_heads, *grad_scores = split_heads(grad, layer.heads)
            for name, grad_score in zip(attn_names, grad_scores):
                blocks.gradient(name)[:] += np.einsum("nh,nhd->hd", grad_score, heads)
                grad_heads = grad_heads + grad_score[..., None] * blocks.weights[name]
            return grad_heads.reshape(z.shape)

        return np.hstack([z, *scores]), backward

    return chain(project, append_scores) if layer.conv == Conv.ATTENTION else project


def split_heads(messages: np.ndarray, n_heads: int):
    """Split attention messages into vectors [node, head, width], source and destination scores."""
    vectors, src_scores, dst_scores = np.hsplit(messages, [-2 * n_heads, -n_heads])
    return vectors.reshape(len(messages), n_heads, -1), src_scores, dst_scores


def attention_scores(edges: LocalEdges, src_scores: np.ndarray, dst_scores: np.ndarray):
    """Return the attention score for each edge and head, and the leaky ReLU slope applied to it."""
    raw_scores = src_scores.take(edges.src, axis=0) + dst_scores.take(edges.dst, axis=0)
    slope = np.where(raw_scores > 0, 1, ATTENTION_SLOPE).astype(raw_scores.dtype)
    return raw_scores * slope, slope


def attention_step(blocks: Blocks, layer: Layer, edges: LocalEdges) -> Step:
    """Aggregate messages by attention. `edges` must hold all incoming edges of each destination."""

    def forward(messages):
        vectors, src_scores, dst_scores = split_heads(messages, layer.heads)
        scores, slope = attention_scores(edges, src_scores, dst_scores)
        attn, _ = edges.incoming.softmax(scores)
        masked_attn, dropout_backward = blocks.dropout(layer.attention_dropout)(attn)

        def backward(grad):
            grad = grad.reshape(edges.n_dst, layer.heads, -1)
            scaled_grad = attn * dropout_backward(
                edges.incoming.dot(grad, vectors, edges.src)
            )
            grad_scores = (
                scaled_grad - attn * edges.incoming.sum(scaled_grad)[edges.dst]
            ) * slope
            grad_vectors = edges.outgoing.sum(grad, edges.dst, masked_attn).reshape(
                edges.n_src, -1
            )
            grad_dst_scores = np.zeros_like(dst_scores)
            grad_dst_scores[: edges.n_dst] = edges.incoming.sum(grad_scores)
            return np.hstack(
                [grad_vectors, edges.outgoing.sum(grad_scores), grad_dst_scores]
            )

        return (
            edges.incoming.sum(vectors, edges.src, masked_attn).reshape(
                edges.n_dst, -1
            ),
            backward,
        )

    return forward


def self_terms_step(blocks: Blocks, layer: Layer, learned: slice = ALL_ROWS) -> Step:
    """Compute the self terms for `update`: self projections, mapping term and residual, if any."""
    steps = []
    if layer.conv == Conv.MEAN:
        steps += [
            blocks.linear(f"{block}.self_weight", ALL_ROWS, learned)
            for block in layer.conv_blocks
        ]
    if layer.n_mapped:
        mapping = blocks.linear(
            f"map{layer.index}.weight", slice(layer.n_out, None), learned
        )
        steps.append(lambda h: mapping(h[:, : layer.n_mapped]))
    if layer.residual:
        steps.append(chain())

    def forward(h):
        terms = [step(h) for step in steps]

        def backward(grad):
            grad_h, offset = np.zeros_like(h[:, learned]), 0
            for term, term_backward in terms:
                grad_inputs = term_backward(grad[:, offset : offset + term.shape[1]])
                grad_h[:, : grad_inputs.shape[1]] += grad_inputs
                offset += term.shape[1]
            return grad_h

        return np.hstack([h[:, :0], *(term for term, _ in terms)]), backward

    return forward


class _SelfTermReader:
    """Reads the output columns of `self_terms_step` in order and collects their gradient."""

    def __init__(self, own: np.ndarray):
        self.own = own
        self.gradient = np.zeros_like(own)
        self._used = 0

    def add_next(self, h: np.ndarray):
        columns = slice(self._used, self._used + h.shape[1])
        self._used = columns.stop

        def backward(grad):
            self.gradient[:, columns] = grad
            return grad

        return h + self.own[:, columns], backward


def _convolution_step(
    blocks: Blocks, layer: Layer, self_terms: _SelfTermReader
) -> Step:
    steps = [blocks.bias(*(f"{block}.bias" for block in layer.conv_blocks))]
    if layer.conv == Conv.MEAN:
        steps.append(self_terms.add_next)
    if layer.activates_branches:
        steps.append(ACTIVATION_STEPS[layer.activation])
    return chain(*steps)


def branch_outputs(
    blocks: Blocks, layer: Layer, pooled: list[np.ndarray], own: np.ndarray
):
    """Return the convolution output before its branches are merged, as [node, branch, width]."""
    outputs, _ = _convolution_step(blocks, layer, _SelfTermReader(own))(
        np.hstack(pooled)
    )
    return outputs.reshape(len(own), layer.n_branches, layer.branch_width)


def update(blocks: Blocks, layer: Layer, pooled: list[np.ndarray], own: np.ndarray):
    """Compute the layer output from the pooled messages and the self terms `own`.

    Also returns a backward function that gives the gradients with respect to `pooled` and `own`.
    """
    self_terms = _SelfTermReader(own)
    map_block = f"map{layer.index}"
    steps = [
        _convolution_step(blocks, layer, self_terms),
        blocks.merge(layer.merge, layer.n_branches, f"mix{layer.index}"),
    ]
    if layer.n_mapped:
        project_merged = blocks.affine(map_block, slice(layer.n_out))
        steps += [project_merged, self_terms.add_next, elu, blocks.normalize(map_block)]
    if layer.gated:
        steps.append(blocks.gate(layer.gate_block))
    if layer.residual:
        steps.append(self_terms.add_next)
    if layer.activates_output:
        steps.append(ACTIVATION_STEPS[layer.activation])
    h, backward = chain(*steps, blocks.dropout(layer.dropout))(np.hstack(pooled))
    return h, lambda grad: (np.hsplit(backward(grad), len(pooled)), self_terms.gradient)


def head_step(blocks: Blocks, network: Network) -> Step:
    """Build the classification head, which maps the last layer's output to class logits."""

    def mlp(block: str) -> Step:
        return chain(blocks.affine(block), blocks.normalize(block), elu)

    steps = [blocks.normalize("norm")] if network.head_norm else []
    if network.residual_head:
        steps.append(residual(mlp("mlp1"), RESIDUAL_DECAY**network.n_layers))
        steps.append(residual(mlp("mlp2"), RESIDUAL_DECAY ** (network.n_layers + 1)))
    else:
        steps.append(mlp("mlp1"))
    return chain(*steps, blocks.affine("project"))


def apply_layer(
    blocks: Blocks, layer: Layer, h: np.ndarray, pooled: list, learned: slice = ALL_ROWS
):
    """Apply a layer to node vectors `h`, given a (pooled messages, backward) pair per relation.

    The returned backward function gives the gradient with respect to `h` and the result of each
    relation's backward function.
    """
    own, own_backward = self_terms_step(blocks, layer, learned)(h)
    out, update_backward = update(
        blocks, layer, [messages for messages, _ in pooled], own
    )

    def backward(grad):
        grad_pooled, grad_own = update_backward(grad)
        return own_backward(grad_own), [
            fn(g) for (_, fn), g in zip(pooled, grad_pooled)
        ]

    return out, backward


def apply_pooled_layer(
    blocks: Blocks,
    layer: Layer,
    h: np.ndarray,
    pooled: list[np.ndarray],
    learned: slice = ALL_ROWS,
):
    """Run `apply_layer` on neighbour vectors that were pooled before projection.

    Means and normalized sums are linear, so projecting after pooling gives the same result.
    """
    projected = [
        message_step(blocks, layer, block, learned)(vectors)
        for block, vectors in zip(layer.conv_blocks, pooled)
    ]
    return apply_layer(blocks, layer, h, projected, learned)


def sampled_layer_step(
    blocks: Blocks, layer: Layer, relations: list[LocalEdges], learned: slice = ALL_ROWS
) -> Step:
    """Build a full layer over sampled edges, which carry weights unless it uses attention."""

    def aggregate_step(block: str, edges: LocalEdges) -> Step:
        project = message_step(blocks, layer, block, learned)
        if layer.conv == Conv.ATTENTION:
            feature_dropout = blocks.dropout(layer.feature_dropout, learned)
            return chain(feature_dropout, project, attention_step(blocks, layer, edges))

        def weighted_sum(h):
            total = edges.incoming.sum(h, edges.src, edges.weight)
            return total, lambda grad: edges.outgoing.sum(grad, edges.dst, edges.weight)

        return chain(weighted_sum, project)

    def forward(h):
        n_dst = relations[0].n_dst
        pooled = [
            aggregate_step(block, edges)(h)
            for block, edges in zip(layer.conv_blocks, relations)
        ]
        out, layer_backward = apply_layer(blocks, layer, h[:n_dst], pooled, learned)

        def backward(grad):
            grad_own, grad_sources = layer_backward(grad)
            grad_h = sum(grad_sources)
            grad_h[:n_dst] += grad_own
            return grad_h

        return out, backward

    return forward
