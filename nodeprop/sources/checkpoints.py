"""Model checkpoints as (model_name, tensor, shape, vals) rows; size is independent of the graph."""

import json
import math
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nodeprop.models.architectures import Network, Weights
from nodeprop.sources.files import Folder
from nodeprop.sources.stores import folder_name
from nodeprop.sources.tables import SCHEMAS

_VERSION_FILE_PATTERN = re.compile(r"version-(\d+)\.parquet")


class CheckpointError(ValueError):
    """Raised when a checkpoint is missing, invalid or incompatible with the network."""


def restore_weights(params: DataFrame, network: Network, dtype=np.float64) -> Weights:
    """Load the network's tensors from `params`, validating their shapes and values."""
    table = params.filter(col("model_name") == network.name).toArrow()
    shapes = {
        name: tuple(shape)
        for name, shape in zip(table["tensor"].to_pylist(), table["shape"].to_pylist())
    }
    expected = network.shapes()
    errors = [
        f"{name} should be {expected.get(name, 'absent')} but is {shapes.get(name, 'absent')}"
        for name in sorted(expected | shapes)
        if expected.get(name) != shapes.get(name)
    ]
    weights = {}
    for name, vals in zip(table["tensor"].to_pylist(), table["vals"]):
        weights[name] = vals.values.to_numpy(zero_copy_only=False).astype(dtype)
        if len(vals) != math.prod(shapes[name]) or not np.isfinite(weights[name]).all():
            errors.append(
                f"{name} does not hold {math.prod(shapes[name])} finite numbers"
            )
    if errors:
        raise CheckpointError(f"checkpoint of {network.name}: {'; '.join(errors)}")
    return {name: weights[name].reshape(shape) for name, shape in expected.items()}


def weights_to_table(network: Network, weights: Weights) -> pa.Table:
    tensors = weights.values()
    return pa.table(
        {
            "model_name": [network.name] * len(weights),
            "tensor": list(weights),
            "shape": pa.array(
                [tensor.shape for tensor in tensors], pa.list_(pa.int32())
            ),
            "vals": pa.array([tensor.ravel().astype(np.float32) for tensor in tensors]),
        }
    )


class RunCheckpoints:
    """Versioned model checkpoints for a run.

    Each save writes a new file, so an interrupted save cannot corrupt the previous checkpoint.
    `notes` holds metadata, such as options and input scaling, stored as JSON in the Parquet footer.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        run_name: str,
        notes: dict | None = None,
    ):
        self._spark = spark
        self._footer = {"notes": json.dumps(notes)}
        self._folder = Folder(spark, f"{out_dir}/checkpoints/{folder_name(run_name)}")
        self._last_saved: str | None = None

    def _latest(self) -> int:
        matches = map(_VERSION_FILE_PATTERN.fullmatch, self._folder.names())
        return max((int(match[1]) for match in matches if match), default=0)

    def exists(self) -> bool:
        return self._latest() > 0

    def save(self, network: Network, weights: Weights) -> None:
        """Write a new version and delete the one previously saved by this instance."""
        filename = f"version-{self._latest() + 1}.parquet"
        table = weights_to_table(network, weights)
        self._folder.add_table(filename, table.replace_schema_metadata(self._footer))
        if self._last_saved:
            self._folder.remove(self._last_saved)
        self._last_saved = filename

    def restore(self, network: Network, dtype=np.float64) -> Weights:
        path = self._folder.child(self._latest_name())
        params = self._spark.read.schema(SCHEMAS["model_params"]).parquet(path)
        return restore_weights(params, network, dtype)

    def saved_notes(self) -> dict:
        footer = pq.read_metadata(
            pa.BufferReader(self._folder.read(self._latest_name()))
        ).metadata
        if not (notes := json.loads(footer.get(b"notes", "null"))):
            raise CheckpointError(
                f"the checkpoint in {self._folder.path} holds only weights"
            )
        return notes

    def _latest_name(self) -> str:
        if not self.exists():
            raise CheckpointError(f"no checkpoint in {self._folder.path}")
        return f"version-{self._latest()}.parquet"
