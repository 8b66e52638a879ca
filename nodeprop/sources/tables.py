"""The input tables and their declared schemas."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "papers": "node_idx bigint, label int, split string",
    "citations": "src bigint, dst bigint",
    "paper_features": "node_idx bigint, feat array<float>",
    "paper_embeddings": "node_idx bigint, variant string, emb array<float>",
    "paper_ids": "node_idx bigint, paper_id string",
    "submission_template": "id string, label string",
    "run_logits": "node_idx bigint, run_name string, logits array<float>, written_at timestamp",
    "batch_log": (
        "run_id bigint, phase string, epoch int, step int, loss float, n_correct int, "
        "n_papers int, logged_at timestamp"
    ),
    "model_params": "model_name string, tensor string, shape array<int>, vals array<float>",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a stored table or has the wrong type."""


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in `schema`, validating their presence and types.

    Passing the schema to Spark's reader would silently fill missing columns with nulls.
    """
    df = spark.read.parquet(path)
    actual = dict(df.dtypes)
    expected = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    errors = [
        f"column {name} should be {dtype} but is {actual.get(name, 'missing')}"
        for name, dtype in expected.items()
        if actual.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{path}: {'; '.join(errors)}")
    return df.select(*expected)


class Tables:
    """Reader for input tables, each stored as a NAME.parquet file or directory in `data_dir`.

    `overrides` maps individual tables to another directory, such as an upstream job's output.
    The optional node_clusters table is read only if it has an override.
    """

    def __init__(self, spark: SparkSession, data_dir: str, **overrides: str | None):
        self.spark = spark
        self._folders = {
            name: str(overrides.get(name) or data_dir).rstrip("/") for name in SCHEMAS
        }
        self._clusters_dir = overrides.get("node_clusters")

    @classmethod
    def choose(
        cls,
        spark: SparkSession,
        data_dir: str,
        graph_dir: str | None,
        embeddings_dir: str | None,
    ) -> "Tables":
        """Create a reader with optional graph (papers, citations) and embeddings directories."""
        graph_overrides = {"papers": graph_dir, "citations": graph_dir}
        return cls(spark, data_dir, paper_embeddings=embeddings_dir, **graph_overrides)

    def read(self, name: str) -> DataFrame:
        return read_parquet(
            self.spark, f"{self._folders[name]}/{name}.parquet", SCHEMAS[name]
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(self.read(name).schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source accepts a single file only if the path is a glob pattern.
        return reader.parquet(f"{self._folders[name]}/{{{name}.parquet}}")

    @cached_property
    def papers(self) -> DataFrame:
        return self.read("papers")

    @cached_property
    def citations(self) -> DataFrame:
        return self.read("citations")

    @cached_property
    def features(self) -> DataFrame:
        return self.read("paper_features")

    @cached_property
    def embeddings(self) -> DataFrame:
        return self.read("paper_embeddings")

    @cached_property
    def paper_ids(self) -> DataFrame:
        return self.read("paper_ids")

    @cached_property
    def submission_template(self) -> DataFrame:
        return self.read("submission_template")

    @cached_property
    def run_logits(self) -> DataFrame:
        return self.read("run_logits")

    @cached_property
    def batch_log(self) -> DataFrame:
        return self.read("batch_log")

    @cached_property
    def model_params(self) -> DataFrame:
        return self.read("model_params")

    @cached_property
    def node_clusters(self) -> DataFrame | None:
        if self._clusters_dir is None:
            return None
        path = f"{self._clusters_dir}/node_clusters.parquet"
        return read_parquet(self.spark, path, "node_idx bigint, cluster bigint")
