"""Find duplicate keys among a large number of small records without shuffling one row per record.

A record is three integers: a hashed key, a doc_id and a position. Records are hash-partitioned into
buckets by key, and each batch of texts packs its records into one binary value per bucket.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from nodeprop.llm.arrays import (
    Batches,
    binary_array,
    find_run_bounds,
    get_string_buffers,
    rebatch_by_size,
)

PACKED_RECORDS_SCHEMA = "bucket long, records binary"

# There is at most one record per word, so a bucket's keys fit in one task's memory.
TEXT_BYTES_PER_BUCKET = 2**22

_FIELDS_PER_RECORD = 3
_RECORDS_PER_CHUNK = 2**20


def estimate_bucket_count(texts: DataFrame) -> int:
    """Estimate the bucket count from the size of `text`. More would only shrink the packed values."""
    (n_bytes,) = texts.agg(F.sum(octet_length("text"))).first()
    return (n_bytes or 0) // TEXT_BYTES_PER_BUCKET + 1


def pack_into_buckets(keys, doc_ids, positions, n_buckets: int) -> pa.RecordBatch:
    """Pack the records into one PACKED_RECORDS_SCHEMA row per non-empty bucket."""
    buckets = keys % n_buckets
    order = np.argsort(buckets)
    records = np.stack(
        [keys[order], doc_ids[order], positions[order]], axis=1, dtype=np.int64
    )
    run_starts, _ = find_run_bounds(buckets[order])
    offsets = np.append(run_starts, len(order)) * _FIELDS_PER_RECORD * records.itemsize
    packed = binary_array(offsets, records.ravel().view(np.uint8))
    return pa.record_batch({"bucket": buckets[order[run_starts]], "records": packed})


def find_duplicate_records(
    bucket: Batches, chunk_size: int = _RECORDS_PER_CHUNK
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a bucket's records with duplicate keys, each with its key's earliest record so far.

    The bucket is read about `chunk_size` records at a time, and only one record per key is retained
    between chunks, so a hot key uses no more memory than a rare one. A record may be yielded more
    than once. Every record but a key's earliest is paired with an earlier record at least once.
    """
    seen = np.empty((0, _FIELDS_PER_RECORD), np.int64)
    for batch in rebatch_by_size(
        bucket, chunk_size * _FIELDS_PER_RECORD * seen.itemsize, chunk_size, "records"
    ):
        data, _ = get_string_buffers(batch["records"])
        records = np.concatenate(
            [seen, data.view(np.int64).reshape(-1, _FIELDS_PER_RECORD)]
        )
        is_duplicate = pd.Series(records[:, 0]).duplicated(keep=False).to_numpy()
        duplicates = records[is_duplicate]
        duplicates = duplicates[np.lexsort(duplicates.T[::-1])]
        run_starts, run_ends = find_run_bounds(duplicates[:, 0])
        yield duplicates, np.repeat(
            duplicates[run_starts], run_ends - run_starts + 1, axis=0
        )
        seen = np.concatenate([records[~is_duplicate], duplicates[run_starts]])
