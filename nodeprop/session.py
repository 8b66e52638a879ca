"""Spark session creation, library configuration and concurrency helpers."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

HOT_KEY_ROWS_CONF = "spark.nodeprop.hotKeyRows"
TASK_BYTES_CONF = "spark.nodeprop.taskBytes"
STEPS_PER_JOB_CONF = "spark.nodeprop.stepsPerJob"

# Iterative jobs run many small, repeated plans and accumulate checkpoints. Their bucketed tables
# are already sorted. Streaming state has no watermark and can outgrow the heap.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "500",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def create_session(app_name: str = "nodeprop") -> SparkSession:
    """Get or create the CLI session; master, memory and partitions come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def get_hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a hot key is split into chunks of about this size."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "25000"))


def task_bytes(spark: SparkSession) -> int:
    """Return the memory budget for vector data per Python task, in bytes."""
    return int(spark.conf.get(TASK_BYTES_CONF, str(256 * 2**20)))


def get_steps_per_job(spark: SparkSession) -> int:
    """Return the maximum number of training steps per job. The log is written after each job."""
    return int(spark.conf.get(STEPS_PER_JOB_CONF, "128"))


def get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_wave_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes of vector data to shuffle at once.

    Larger shuffles are split into waves to limit disk usage.
    """
    return get_default_parallelism(spark) * task_bytes(spark) // 2


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def in_background(
    spark: SparkSession, action: Callable[[], object]
) -> Iterator[Future]:
    """Run `action` on a background thread in the caller's job group, and wait for it on exit."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(copy_context().run, inheritable_thread_target(spark)(action))


def run_concurrently(
    spark: SparkSession,
    first_action: Callable[[], object],
    *other_actions: Callable[[], object]
) -> list:
    """Run independent actions concurrently to avoid idle cores; return their results in order."""
    with ExitStack() as stack:
        futures = [
            stack.enter_context(in_background(spark, action))
            for action in other_actions
        ]
        return [first_action(), *(future.result() for future in futures)]
