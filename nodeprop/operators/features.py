"""Scaling, dimensionality reduction and assembly of the papers' input vectors."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, log1p

from nodeprop.domain import EMBEDDING_WIDTH, FEATURE_WIDTH, VARIANTS
from nodeprop.functions.matrices import list_array_to_matrix, map_vectors
from nodeprop.functions.vectors import is_valid_vector, coalesce_to_zeros
from nodeprop.operators.folding import tree_aggregate
from nodeprop.operators.skew import skew_join_wide
from nodeprop.sources.workspace import checkpoint, temporary_table

N_COMPONENTS = 196

DEGREE_SCALINGS = ("log", "linear", "none")

# Standardizing would amplify numerical noise in a component with less than this fraction of the
# first component's variance, so the loaders set such components to zero.
NEGLIGIBLE_VARIANCE = 1e-9


def resolve_variant_name(choice: int) -> str:
    """Map the loader's numeric option to a variant name, defaulting to the last if out of range."""
    return VARIANTS[choice - 1] if 1 <= choice <= len(VARIANTS) else VARIANTS[-1]


def usable_features(features: DataFrame) -> DataFrame:
    return features.filter(is_valid_vector(col("feat"), FEATURE_WIDTH))


def filter_valid_embeddings(
    embeddings: DataFrame, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    return embeddings.filter(is_valid_vector(col("emb"), width))


def join_vectors(
    nodes: DataFrame, vectors: DataFrame, keys: Sequence[str] = ("node_idx",)
):
    """Left-join wide rows without broadcasting, as file size is a poor estimate of memory use."""
    return nodes.join(vectors.hint("merge"), list(keys), "left")


def with_features(
    nodes: DataFrame, features: DataFrame, keys: Sequence[str] = ("node_idx",)
) -> DataFrame:
    """Add the text features as `x`, using zeros where they are missing or invalid."""
    joined = join_vectors(nodes, usable_features(features), keys)
    return joined.withColumn("x", coalesce_to_zeros(col("feat"), FEATURE_WIDTH)).drop(
        "feat"
    )


def with_embeddings(
    nodes: DataFrame,
    embeddings: DataFrame,
    variants: Sequence[str],
    width: int = EMBEDDING_WIDTH,
) -> DataFrame:
    """Concatenate the embeddings of `variants` as `emb`, zero-filling missing or invalid ones."""
    nodes = nodes.withColumn("emb", F.array().cast("array<float>"))
    for variant in variants:
        variant_df = filter_valid_embeddings(
            embeddings.filter(col("variant") == variant), width
        )
        joined = join_vectors(
            nodes, variant_df.select("node_idx", col("emb").alias("next"))
        )
        concatenated = concat("emb", coalesce_to_zeros(col("next"), width))
        nodes = joined.withColumn("emb", concatenated).drop("next")
    return nodes


def count_embedded_papers(
    papers: DataFrame, embeddings: DataFrame, variant: str, width: int
) -> int:
    """Count the papers with a valid embedding. Returns 0 if `variant` or `width` is wrong."""
    variant_df = filter_valid_embeddings(
        embeddings.filter(col("variant") == variant), width
    )
    return papers.join(variant_df.select("node_idx"), "node_idx", "left_semi").count()


def column_moments(df: DataFrame, vector: Column, pairwise: bool = False):
    """Compute (count, column means, sums of squared deviations) in one pass; None if `df` is empty.

    With `pairwise` the sums form the full scatter matrix. Partial results are centred before they
    are merged (Chan, Golub and LeVeque, 1983), so large means cause no loss of precision.
    """

    def compute_batch_moments(batch):
        x = list_array_to_matrix(batch[0])
        # Shift by the first row so that a constant column has exactly zero deviation.
        mean = x[0] + (x - x[0]).mean(axis=0)
        centred = x - mean
        return (
            len(x),
            mean,
            centred.T @ centred if pairwise else np.square(centred).sum(axis=0),
        )

    def merge_moments(left, right):
        (n_left, mean_left, m2_left), (n_right, mean_right, m2_right) = left, right
        n = n_left + n_right
        delta = mean_right - mean_left
        correction = (np.outer(delta, delta) if pairwise else delta**2) * (
            n_left * n_right / n
        )
        return n, mean_left + delta * (n_right / n), m2_left + m2_right + correction

    return tree_aggregate(
        df.select(vector.alias("vector")), compute_batch_moments, merge_moments
    )


def _compute_mean_std(
    nodes: DataFrame, vectors: DataFrame, column: str, width: int
) -> np.ndarray:
    """Compute means and standard deviations over `nodes`; missing or invalid vectors count as zero.

    Only ids are joined to find vectors without a matching node. The vectors themselves are
    shuffled only if many are unmatched.
    """
    unmatched_ids = temporary_table(
        vectors.select("node_idx").join(nodes, "node_idx", "left_anti")
    )
    matched = skew_join_wide(vectors, unmatched_ids, ["node_idx"], "left_anti")
    moments = column_moments(
        matched.filter(is_valid_vector(col(column), width)), col(column)
    )
    if moments is None:
        return np.zeros((2, width))
    (n_valid, means, m2), n = moments, nodes.count()
    m2 = m2 + means**2 * (n_valid * (n - n_valid) / n)
    return np.stack([means * (n_valid / n), np.sqrt(m2 / n)])


def standardize_vector(df: DataFrame, vector: Column) -> Column:
    """Scale `vector` to mean 0 and population std 1 over `df`. Constant columns become 0."""
    moments = column_moments(df, vector)
    if moments is None:
        return vector.cast("array<double>")
    n, mean, m2 = moments
    std = np.where(m2 > 0, np.sqrt(m2 / n), np.inf)
    return map_vectors(vector, lambda x: (x - mean) / std)


def fit_pca(df: DataFrame, vector: Column):
    """Return (column means, sample variances, principal components), or None if `df` is empty.

    The components are unit column vectors, sorted by descending variance.
    """
    moments = column_moments(df, vector, pairwise=True)
    if moments is None:
        return None
    n, mean, scatter = moments
    variances, components = np.linalg.eigh(scatter / max(n - 1, 1))
    # Eigenvector signs are arbitrary. Make the largest-magnitude entry positive for reproducibility.
    components *= np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(len(components))]
    )
    return mean, np.maximum(variances[::-1], 0), components[:, ::-1]


def _fit_top_components(
    df: DataFrame, vector: Column, n_components: int, negligible: float
):
    """Return (column means, top principal components), or None if `df` is empty.

    Components whose variance is below `negligible` times that of the first are set to zero.
    """
    pca = fit_pca(df, vector)
    if pca is None:
        return None
    mean, variances, components = pca
    return (
        mean,
        (components * (variances >= negligible * variances[0]))[:, :n_components],
    )


def _project(vector: Column, mean: np.ndarray, components: np.ndarray) -> Column:
    return map_vectors(vector, lambda x: (x - mean) @ components)


def project_pca(df: DataFrame, vector: Column, n_components: int) -> Column:
    """Centre `vector` and project it onto the top principal components fitted on `df`."""
    pca = _fit_top_components(df, vector, n_components, negligible=1e-15)
    return _project(vector, *pca) if pca else vector.cast("array<double>")


def degree_vector() -> Column:
    return F.array("out_deg", "in_deg").cast("array<double>")


@dataclass(frozen=True)
class InputScaling:
    """Input scaling parameters, stored as plain lists so they can be saved with the weights.

    The raw inputs are the text features x and, for networks that use them, emb, out_deg and in_deg.
    `reduction` holds the optional PCA means and components for the text features. A hub's degrees
    would dominate the other inputs in training, so `degree_scaling` can log-transform and
    standardize the degrees (`log`) or divide them by their standard deviation (`linear`). A column
    with zero standard deviation becomes 0.
    """

    reduction: list | None
    degree_scaling: str
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(
        cls, df: DataFrame, n_components: int | None, degree_scaling: str
    ) -> "InputScaling":
        pca = n_components and _fit_top_components(
            df, col("x"), n_components, NEGLIGIBLE_VARIANCE
        )
        unscaled = cls(
            [array.tolist() for array in pca] if pca else None, degree_scaling, [], []
        )
        moments = column_moments(df, unscaled._joined(df))
        if moments is None:
            return unscaled
        n, means, m2 = moments
        means = means.tolist()
        stds = np.sqrt(m2 / n).tolist()
        if "in_deg" in df.columns and degree_scaling != "log":
            means[-2:] = [0.0, 0.0]
            if degree_scaling == "none":
                stds[-2:] = [1.0, 1.0]
        return replace(unscaled, means=means, deviations=stds)

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the raw input columns with the scaled input vector `x`."""
        x = map_vectors(self._joined(df), self._scaled)
        return df.withColumn("x", x).drop("emb", "out_deg", "in_deg")

    def inputs_of(self, batch: pa.RecordBatch) -> np.ndarray:
        """Scale an Arrow batch within a task. Unlike `apply`, rejects PCA and log-scaled degrees."""
        if self.reduction or self.degree_scaling == "log":
            raise ValueError("reduced features and logarithms of degrees need `apply`")
        inputs = list_array_to_matrix(batch["x"])
        if "in_deg" in batch.column_names:
            extra_inputs = (
                list_array_to_matrix(batch["emb"]),
                batch["out_deg"],
                batch["in_deg"],
            )
            inputs = np.column_stack([inputs, *extra_inputs])
        return self._scaled(inputs)

    def of_columns(self, columns: np.ndarray | slice) -> "InputScaling":
        """Return the scaling for a model that uses only the given input columns."""
        if not self.means:
            return self
        means, stds = np.array([self.means, self.deviations])[:, columns].tolist()
        return replace(self, means=means, deviations=stds)

    def _scaled(self, inputs: np.ndarray) -> np.ndarray:
        means = np.array(self.means)
        stds = np.array(self.deviations)
        return (inputs - means) / np.where(stds > 0, stds, np.inf)

    def _joined(self, df: DataFrame) -> Column:
        text_features = col("x")
        if self.reduction:
            text_features = _project(text_features, *map(np.array, self.reduction))
        if "in_deg" not in df.columns:
            return text_features
        log_degrees = F.array(log1p("out_deg"), log1p("in_deg"))
        degrees = log_degrees if self.degree_scaling == "log" else degree_vector()
        return concat(text_features, "emb", degrees)


def fit_scaling(
    nodes: DataFrame, features: DataFrame, embeddings: DataFrame | None = None
) -> InputScaling:
    """Fit the scaling that `assemble_inputs` applies without PCA, from the unjoined tables.

    `embeddings` must hold a single variant. If omitted, the text features are the only input.
    """
    stats = [_compute_mean_std(nodes, features, "feat", FEATURE_WIDTH)]
    if embeddings is not None:
        unscaled_degrees = [[0.0, 0.0], [1.0, 1.0]]
        stats += [
            _compute_mean_std(nodes, embeddings, "emb", EMBEDDING_WIDTH),
            unscaled_degrees,
        ]
    return InputScaling(None, "none", *np.hstack(stats).tolist())


def assemble_inputs(df: DataFrame, n_components: int | None = None) -> DataFrame:
    """Build `x` from the standardized text features and embedding, followed by the two degrees.

    `df` has the columns x, emb, out_deg and in_deg. With `n_components` the text features are
    first reduced with PCA.
    """
    df = checkpoint(df)
    return InputScaling.fit(df, n_components, degree_scaling="none").apply(df)


def assemble_inputs_scaled_first(
    df: DataFrame, n_components: int | None = None
) -> DataFrame:
    """Build `x` from the standardized text features, the two degrees and the unscaled embedding.

    With `n_components`, PCA reduces features and degrees together before the embedding is appended.
    """
    df = checkpoint(df)
    x = concat(standardize_vector(df, col("x")), degree_vector())
    if n_components:
        x = project_pca(df, x, n_components)
    return df.withColumn("x", concat(x, "emb")).drop("emb", "out_deg", "in_deg")
