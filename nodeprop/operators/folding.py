"""Aggregate a DataFrame into one fixed-size value, such as column moments or a gradient."""

import math
import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame

Summary = TypeVar("Summary")

FAN_IN = 32


def add_up(left, right):
    """Sum two numbers or arrays, or merge nested dicts of them by summing matching keys."""
    if not isinstance(left, dict):
        return left + right
    return (
        left
        | right
        | {key: add_up(left[key], right[key]) for key in left if key in right}
    )


def tree_aggregate(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary],
    n_tasks: int | None = None,
) -> Summary | None:
    """Summarize each Arrow batch and merge the summaries. Returns None if `df` is empty.

    Summaries are merged within each task and then by tree reduction, so the driver collects at
    most FAN_IN of them. `n_tasks` defaults to the number of input partitions.
    """

    def merge_and_serialize(summaries: Iterator[Summary]) -> Iterator[pa.RecordBatch]:
        first = next(summaries, None)
        if first is not None:
            yield pa.record_batch(
                {"summary": [pickle.dumps(reduce(merge, summaries, first))]}
            )

    def aggregate_partition(batches):
        return merge_and_serialize(
            summarize(batch) for batch in batches if batch.num_rows
        )

    def merge_summaries(batches):
        return merge_and_serialize(
            pickle.loads(value.as_buffer()) for batch in batches for value in batch[0]
        )

    n_tasks = n_tasks or max(df.rdd.getNumPartitions(), 1)
    summaries = df.coalesce(n_tasks).mapInArrow(aggregate_partition, "summary binary")
    while n_tasks > FAN_IN:
        n_tasks = math.ceil(n_tasks / FAN_IN)
        summaries = summaries.repartition(n_tasks).mapInArrow(
            merge_summaries, "summary binary"
        )
    collected = [pickle.loads(row.summary) for row in summaries.collect()]
    return reduce(merge, collected) if collected else None
