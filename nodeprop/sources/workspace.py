"""Materialize intermediate results in shared storage so that they survive executor loss."""

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from nodeprop.session import settings, get_shuffle_partitions
from nodeprop.sources.files import Folder

logger = logging.getLogger(__name__)

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Rows may hold megabytes of packed arrays, so check the row group size from the first row.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 * 2**20),
    "parquet.page.size.row.check.min": "1",
}

# For a few large values that benefit from neither compression nor dictionary encoding.
_PACKED_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_table_scope: ContextVar[Folder | None] = ContextVar("table_scope", default=None)

# Per session: the number of active cleanup contexts and the ExitStack that restores the config.
_shuffle_cleanup_sessions: dict[SparkSession, tuple[int, ExitStack]] = {}
_shuffle_cleanup_lock = threading.Lock()


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions may leave it unset."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="nodeprop-"))
    return spark.sparkContext.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if provided, otherwise a new directory under the shared root."""
    if out_dir:
        return str(out_dir).rstrip("/")
    root = Folder(spark, get_shared_root(spark))
    path = root.child(root.add_folder("output"))
    logger.info("writing to %s", path)
    return path


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query in this context as soon as it finishes.

    Otherwise they remain until the driver runs garbage collection. Contexts may overlap across
    threads; the last one to exit restores the session config.
    """
    with _shuffle_cleanup_lock:
        ref_count, exit_stack = _shuffle_cleanup_sessions.get(spark, (0, ExitStack()))
        if not ref_count:
            exit_stack.enter_context(settings(spark, {SHUFFLE_CLEANUP_CONF: "true"}))
        _shuffle_cleanup_sessions[spark] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            ref_count, exit_stack = _shuffle_cleanup_sessions.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_sessions[spark] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows`, truncate the lineage and clean up the upstream shuffle files."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_root(spark))
    with releasing_shuffles(spark):
        # A DataFrame captures the cleanup setting when it is created.
        rows = rows.select("*")
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint `rows` and compute aggregate metrics over all rows in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(rows.observe(observation, *metric_cols)), observation.get


def _allocate_table(spark: SparkSession) -> tuple[Folder, str]:
    if scope := _table_scope.get():
        return scope, scope.add_folder("table")
    root = Folder(spark, get_shared_root(spark))
    name = root.add_folder("table")
    root.remove(name, at_exit=True)
    return root, name


def _new_table_path(spark: SparkSession) -> str:
    folder, name = _allocate_table(spark)
    return folder.child(name)


def _materialize(rows: DataFrame, path: str, options: dict[str, str]) -> DataFrame:
    with releasing_shuffles(rows.sparkSession):
        rows.write.mode("append").options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def temporary_table(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write Parquet to get size statistics and column pruning."""
    return _materialize(rows, _new_table_path(rows.sparkSession), PARQUET_OPTIONS)


def materialize_packed(rows: DataFrame) -> DataFrame:
    """Write a `temporary_table` tuned for rows that each hold an entire matrix."""
    return _materialize(rows, _new_table_path(rows.sparkSession), _PACKED_OPTIONS)


class PackedTableChain:
    """Manage packed tables for a pipeline where each step reads only the previous step's output."""

    def __init__(self):
        self._held: list[tuple[Folder, str]] = []

    def hand_over(self, tables: Iterable[DataFrame]) -> list[DataFrame]:
        """Materialize `tables` sequentially, then delete the previous step's tables."""
        previous_tables, self._held, materialized_dfs = self._held, [], []
        for df in tables:
            folder, name = _allocate_table(df.sparkSession)
            self._held.append((folder, name))
            materialized_dfs.append(
                _materialize(df, folder.child(name), _PACKED_OPTIONS)
            )
        for folder, name in previous_tables:
            folder.remove(name)
        return materialized_dfs


def materialize_bucketed(
    rows: DataFrame,
    keys: list[str],
    gather: bool = True,
    sort_cols: list[str] | None = None,
) -> DataFrame:
    """Write a `temporary_table` bucketed by `keys`, so joins and groupings on them skip a shuffle.

    Each task writes one file per bucket it has rows for, so the rows are first repartitioned by
    bucket. Set `gather=False` to skip this if each task already holds only a few keys. Files are
    sorted by `sort_cols`, which defaults to `keys`.
    """
    spark = rows.sparkSession
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    n_buckets = min(get_shuffle_partitions(spark), max_buckets)
    df = rows.repartition(n_buckets, *keys) if gather else rows
    name = f"nodeprop_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").options(
        path=_new_table_path(spark), **PARQUET_OPTIONS
    )
    with releasing_shuffles(spark):
        writer.bucketBy(n_buckets, *keys).sortBy(*sort_cols or keys).saveAsTable(name)
    try:
        # The DataFrame retains the files and bucket spec, so the catalog entry can be dropped.
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory under the shared root and delete it on exit."""
    root = Folder(spark, get_shared_root(spark))
    name = root.add_folder("scratch")
    try:
        yield root.child(name)
    finally:
        root.remove(name)


@contextmanager
def table_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's temporary tables on exit instead of at application shutdown."""
    with scratch_folder(spark) as path:
        token = _table_scope.set(Folder(spark, path))
        try:
            yield
        finally:
            _table_scope.reset(token)


def materialize_and_clean_up(
    spark: SparkSession,
    compute: Callable[[], DataFrame],
    materialize: Callable[[DataFrame], DataFrame] = temporary_table,
) -> DataFrame:
    """Materialize the result of `compute`, then delete its intermediate temporary tables."""
    outer_context = copy_context()
    with table_scope(spark):
        return outer_context.run(materialize, compute())
