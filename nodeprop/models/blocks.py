"""Dense building blocks with forward and backward passes, on a matrix with one row per node.

A step takes the matrix `h` and returns its output and a `backward` function. Given the gradient of
the loss with respect to that output, `backward` accumulates the gradients of the step's weights and
returns the gradient with respect to `h`.
"""

from collections.abc import Callable

import numpy as np

from nodeprop.domain import LOSS_DAMPING
from nodeprop.models.architectures import Weights

Step = Callable[[np.ndarray], tuple[np.ndarray, Callable]]

NORM_EPSILON = 1e-5
LEAKY_RELU_SLOPE = 0.01
ALL_ROWS = slice(None)


def chain(*steps: Step) -> Step:
    def forward(h):
        backward_fns = []
        for step in steps:
            h, backward_fn = step(h)
            backward_fns.append(backward_fn)

        def backward(grad):
            for backward_fn in reversed(backward_fns):
                grad = backward_fn(grad)
            return grad

        return h, backward

    return forward


def residual(step: Step, scale: float) -> Step:
    def forward(h):
        out, backward = step(h)
        return h + scale * out, lambda grad: grad + backward(scale * grad)

    return forward


def select_rows(rows: np.ndarray) -> Step:
    """Select the given rows. All other rows receive a zero gradient."""

    def forward(h):
        def backward(grad):
            grad_h = np.zeros_like(h)
            grad_h[rows] = grad
            return grad_h

        return h[rows], backward

    return forward


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def relu(h: np.ndarray):
    return np.maximum(h, 0), lambda grad: grad * (h > 0)


def elu(h: np.ndarray):
    slope = np.exp(np.minimum(h, 0))
    return np.maximum(h, 0) + (slope - 1), lambda grad: grad * slope


def leaky_relu(h: np.ndarray):
    slope = np.where(h > 0, 1, LEAKY_RELU_SLOPE).astype(h.dtype)
    return h * slope, lambda grad: grad * slope


def silu(h: np.ndarray):
    gate = sigmoid(h)
    return h * gate, lambda grad: grad * gate * (1 + h * (1 - gate))


def tanh(h: np.ndarray):
    out = np.tanh(h)
    return out, lambda grad: grad * (1 - out**2)


ACTIVATION_STEPS = {step.__name__: step for step in (relu, elu, leaky_relu, silu, tanh)}


def cross_entropy_per_row(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return np.log(np.exp(shifted).sum(axis=1)) - shifted[np.arange(len(labels)), labels]


def training_loss(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the log-damped cross-entropy summed over rows, and its gradient w.r.t. the logits."""
    cross_entropy = cross_entropy_per_row(logits, labels)
    grad_logits = softmax(logits)
    grad_logits[np.arange(len(labels)), labels] -= 1
    loss = float(np.log1p(cross_entropy / LOSS_DAMPING).sum())
    return loss, grad_logits / (LOSS_DAMPING + cross_entropy[:, None])


class Blocks:
    """Builds the steps that use a network's weights and accumulates their gradients.

    Passing `rng` enables training mode: steps apply dropout and normalize with the current batch's
    statistics, which are recorded in `statistics`.
    """

    def __init__(self, weights: Weights, rng: np.random.Generator | None = None):
        self.weights = weights
        self.rng = rng
        self.gradients: Weights = {}
        self.statistics: Weights = {}

    def gradient(self, name: str) -> np.ndarray:
        if name not in self.gradients:
            self.gradients[name] = np.zeros_like(self.weights[name])
        return self.gradients[name]

    def linear(
        self, name: str, columns: slice = ALL_ROWS, learned: slice = ALL_ROWS
    ) -> Step:
        """Multiply by the given `columns` of a weight. Only `learned` inputs get a gradient."""
        n_in = self.weights[name].shape[-1]
        weight = self.weights[name].reshape(-1, n_in)[:, columns]

        def forward(h):
            def backward(grad):
                self.gradient(name).reshape(-1, n_in)[:, columns] += grad.T @ h
                return grad @ weight[:, learned]

            return h @ weight.T, backward

        return forward

    def bias(self, *names: str) -> Step:
        """Add the concatenation of the named bias tensors, which must all have the same size."""
        bias = np.concatenate([self.weights[name].ravel() for name in names])

        def backward(grad):
            for name, grad_bias in zip(names, np.split(grad.sum(axis=0), len(names))):
                self.gradient(name).reshape(-1)[:] += grad_bias
            return grad

        return lambda h: (h + bias, backward)

    def affine(self, block: str, columns: slice = ALL_ROWS) -> Step:
        return chain(
            self.linear(f"{block}.weight", columns), self.bias(f"{block}.bias")
        )

    def normalize(self, block: str) -> Step:
        """Apply batch normalization (Ioffe and Szegedy, 2015)."""

        def forward(h):
            mean = self.weights[f"{block}.mean"]
            variance = self.weights[f"{block}.var"]
            if self.rng:
                mean, variance = h.mean(axis=0), h.var(axis=0)
                self.statistics[f"{block}.mean"] = mean
                self.statistics[f"{block}.var"] = variance * (
                    len(h) / max(len(h) - 1, 1)
                )
            std = np.sqrt(variance + NORM_EPSILON)
            normalized = (h - mean) / std
            scale = self.weights[f"{block}.scale"]

            def backward(grad):
                grad_scale = (grad * normalized).sum(axis=0)
                self.gradient(f"{block}.scale")[:] += grad_scale
                if self.rng:
                    grad = grad - grad.mean(axis=0) - normalized * (grad_scale / len(h))
                return grad * (scale / std)

            return normalized * scale, backward

        return chain(forward, self.bias(f"{block}.shift"))

    def dropout(self, rate: float, learned: slice = ALL_ROWS) -> Step:
        def forward(h):
            mask = (self.rng.random(h.shape, np.float32) >= rate).astype(h.dtype) / (
                1 - rate
            )
            return h * mask, lambda grad: grad * mask[:, learned]

        return forward if self.rng and rate else chain()

    def gate(self, block: str) -> Step:
        """Scale each row by a learned sigmoid gate computed from that row."""

        def forward(h):
            score, score_backward = self.affine(block)(h)
            gate = sigmoid(score)

            def backward(grad):
                grad_gate = (grad * h).sum(axis=1, keepdims=True)
                return grad * gate + score_backward(grad_gate * gate * (1 - gate))

            return gate * h, backward

        return forward

    def mix_shares(self, block: str, branches: np.ndarray):
        """Return softmax weights over `branches` [node, branch, width] and a backward function."""
        scores, scores_backward = self.affine(block)(
            branches.reshape(-1, branches.shape[2])
        )
        mix_weights = softmax(scores.reshape(*branches.shape[:2], 1))

        def backward(grad):
            grad_scores = mix_weights * (
                grad - (mix_weights * grad).sum(axis=1, keepdims=True)
            )
            return scores_backward(grad_scores.reshape(-1, 1)).reshape(branches.shape)

        return mix_weights, backward

    def merge(self, how: str, n_branches: int, mix_block: str = "") -> Step:
        """Merge the `n_branches` concatenated vectors in each row into one."""

        def forward(h):
            branches = h.reshape(len(h), n_branches, h.shape[1] // n_branches)
            mix_backward = None
            if how == "mix":
                coeffs, mix_backward = self.mix_shares(mix_block, branches)
            elif how in ("max", "min"):
                index = (np.argmax if how == "max" else np.argmin)(
                    branches, axis=1, keepdims=True
                )
                coeffs = index == np.arange(n_branches)[:, None]
            else:
                coeffs = np.full(
                    (n_branches, 1), 1 / n_branches if how == "mean" else 1, h.dtype
                )

            def backward(grad):
                grad_h = grad[:, None] * coeffs
                if mix_backward:
                    grad_h += mix_backward(
                        (grad[:, None] * branches).sum(axis=2, keepdims=True)
                    )
                return grad_h.reshape(h.shape)

            return (coeffs * branches).sum(axis=1), backward

        return (
            chain()
            if how == "concat" or (n_branches == 1 and how != "mix")
            else forward
        )
