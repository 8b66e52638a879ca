"""Dense NumPy reference for the graph, features and nine networks, independent of nodeprop."""

from functools import cache

import numpy as np
import pyarrow.parquet as pq


def standardize(x):
    std = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
    return (x - x.mean(axis=0)) / std


def relu(h):
    return np.maximum(h, 0)


def elu(h):
    return np.where(h > 0, h, np.expm1(np.minimum(h, 0)))


def softmax(scores, axis):
    exp_scores = np.exp(scores - scores.max(axis, keepdims=True))
    return exp_scores / exp_scores.sum(axis, keepdims=True)


def cross_entropy(logits, labels):
    return np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(labels)), labels]


def damped_loss(logits, labels):
    return np.log(1 + cross_entropy(logits, labels) / (1 - np.log(2))).mean()


def _valid_vectors(rows, column, width):
    vectors = {
        row["node_idx"]: np.array(row[column] or [], dtype=float) for row in rows
    }
    return {
        node: x
        for node, x in vectors.items()
        if len(x) == width and np.isfinite(x).all()
    }


class DenseData:
    """Input tables as arrays sorted by paper ID. Adjacency entry [v, u] counts edges u -> v."""

    def __init__(self, folder):
        def read_rows(name):
            return pq.read_table(f"{folder}/{name}.parquet").to_pylist()

        papers = sorted(read_rows("papers"), key=lambda row: row["node_idx"])
        self.ids = np.array([row["node_idx"] for row in papers])
        self.position = {
            node: position for position, node in enumerate(self.ids.tolist())
        }
        self.split = np.array([row["split"] or "" for row in papers])
        self.label = np.array(
            [row["label"] if row["label"] in range(23) else -1 for row in papers]
        )

        self_loops = np.eye(len(papers))
        self.given = np.zeros_like(self_loops)
        for row in read_rows("citations"):
            if row["src"] in self.position and row["dst"] in self.position:
                self.given[self.position[row["dst"]], self.position[row["src"]]] += 1
        cite = np.sign(self.given)
        self.walk = self.given + self_loops
        self.training = np.maximum(cite, cite.T) + self_loops
        self.relations = {"cite": cite, "cite_by": cite.T, "self_loop": self_loops}
        self.degrees = np.column_stack([self.given.sum(axis=0), self.given.sum(axis=1)])

        self.usable_features = _valid_vectors(read_rows("paper_features"), "feat", 300)
        first_variant = [
            row for row in read_rows("paper_embeddings") if row["variant"] == "walk_1"
        ]
        self.x = self._per_paper(self.usable_features, 300)
        self.emb = self._per_paper(_valid_vectors(first_variant, "emb", 64), 64)
        self.assembled = np.hstack(
            [standardize(np.hstack([self.x, self.emb])), self.degrees]
        )

        self.weights = {}
        for row in read_rows("model_params"):
            tensor = np.array(row["vals"]).reshape(row["shape"])
            self.weights.setdefault(row["model_name"], {})[row["tensor"]] = tensor

    def _per_paper(self, vectors, width):
        return np.array([vectors.get(node, np.zeros(width)) for node in self.position])

    def positions(self, ids):
        indices = np.searchsorted(self.ids, ids)
        assert (self.ids[indices] == ids).all()
        return indices

    def labelled(self, *splits):
        return np.isin(self.split, splits) & (self.label >= 0)

    def codes(self, *splits):
        return np.where(self.labelled(*splits), self.label + 1, 1)


@cache
def dense(folder: str) -> DenseData:
    return DenseData(folder)


class DenseNetwork:
    def __init__(self, data, name, weights=None, normalization="both"):
        self.data = data
        self.name = name
        self.normalization = normalization
        self.w = weights or data.weights[name]

    def inputs(self, label_codes, x=None):
        if x is None:
            x = self.data.assembled if self.name.startswith("label") else self.data.x
        if self.name.startswith("plain"):
            return x
        vectors = self.w["label_emb"][label_codes]
        if self.name != "label_attn":
            vectors = vectors / np.maximum(
                np.sqrt((vectors**2).sum(axis=1, keepdims=True)), 1
            )
        return np.hstack([x, vectors])

    def affine(self, block, h):
        return h @ self.w[f"{block}.weight"].T + self.w[f"{block}.bias"]

    def norm(self, block, h):
        normalized = (h - self.w[f"{block}.mean"]) / np.sqrt(
            self.w[f"{block}.var"] + 1e-5
        )
        return normalized * self.w[f"{block}.scale"] + self.w[f"{block}.shift"]

    def mlp(self, block, h):
        return elu(self.norm(block, self.affine(block, h)))

    def mapped(self, k, *parts):
        return self.norm(f"map{k}", elu(self.affine(f"map{k}", np.hstack(parts))))

    def gated(self, h, g):
        return h + g * np.exp(-np.logaddexp(0, -self.affine("gate", g)))

    def decayed_head(self, h):
        h = h + 0.618**2 * self.mlp("mlp1", h)
        return self.affine("project", h + 0.618**3 * self.mlp("mlp2", h))

    def sage(self, block, adj, h):
        neigh_mean = adj @ h / np.maximum(adj.sum(axis=1, keepdims=True), 1)
        h_self = h @ self.w[f"{block}.self_weight"].T
        return (
            h_self
            + neigh_mean @ self.w[f"{block}.neigh_weight"].T
            + self.w[f"{block}.bias"]
        )

    def conv(self, block, adj, h):
        in_deg = adj.sum(axis=1, keepdims=True)
        out_deg = adj.sum(axis=0)
        scales = {
            "both": np.sqrt(in_deg * out_deg),
            "left": out_deg,
            "right": in_deg,
            "none": 1,
        }
        return self.affine(block, adj / np.maximum(scales[self.normalization], 1) @ h)

    def attention(self, block, adj, h, head):
        z = h @ self.w[f"{block}.weight"][head].T
        s = (
            z @ self.w[f"{block}.attn_src"][head]
            + z @ self.w[f"{block}.attn_dst"][head][:, None]
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            return (
                np.nan_to_num(softmax(np.maximum(s, 0.2 * s) + np.log(adj), axis=1)),
                z,
            )

    def attn(self, block, adj, h):
        biases = enumerate(self.w[f"{block}.bias"])
        return np.array(
            [np.matmul(*self.attention(block, adj, h, k)) + b for k, b in biases]
        )

    def per_relation(self, layer, k, h, relations=("cite", "cite_by", "self_loop")):
        return np.array(
            [layer(f"conv{k}.{rel}", self.data.relations[rel], h) for rel in relations]
        )

    def relation_weights(self, k, stacked):
        return softmax(self.affine(f"mix{k}", stacked), axis=0)

    def mixed(self, k, stacked):
        return (self.relation_weights(k, stacked) * stacked).sum(axis=0)

    def layer(self, k, h):
        adj, block = self.data.training, f"conv{k}"
        match self.name:
            case "label_sage" | "plain_sage":
                return self.sage(block, adj, h)
            case "plain_conv":
                return relu(self.conv(block, adj, h))
            case "label_conv":
                return self.mapped(k, relu(self.conv(block, adj, h)), h)
            case "plain_attn":
                heads = relu(self.attn(block, adj, h))
                return heads.mean(axis=0) if k else np.hstack(heads)
            case "label_attn":
                return self.mapped(k, relu(self.attn(block, adj, h)).mean(axis=0), h)
            case "relation_sage":
                return self.mixed(k, self.per_relation(self.sage, k, h))
            case "relation_conv":
                relation_outputs = self.per_relation(
                    self.conv, k, h, ("cite", "cite_by")
                )
                return self.mapped(k, *relation_outputs, h if k else h[:, :-64])
            case "relation_attn":
                return self.mapped(
                    k, self.mixed(k, self.per_relation(self.attn, k, h)[:, 0]), h
                )

    def logits(self, label_codes, x=None):
        h = self.layer(0, self.inputs(label_codes, x))
        if not self.name.endswith("attn") and self.name != "relation_conv":
            h = relu(h)
        g = self.layer(1, h)
        match self.name:
            case "plain_attn":
                return self.decayed_head(self.norm("norm", g))
            case "label_attn":
                return self.affine(
                    "project", self.mlp("mlp1", self.norm("norm", self.gated(h, g)))
                )
            case "relation_conv":
                return self.affine("project", self.mlp("mlp1", h + g))
            case "relation_sage" | "relation_attn":
                return self.decayed_head(self.gated(h, g))
        return self.decayed_head(self.norm("norm", self.gated(h, g)))
