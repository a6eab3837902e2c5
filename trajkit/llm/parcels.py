"""Shuffle small fixed-width records by packing them into binary rows.

Records in a batch that hash to the same bucket are packed into one row. There are never more rows than records, and
typically hundreds of times fewer, which saves Spark the cost of sorting and writing each record separately.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trajkit.llm.arrays import run_boundaries, splitmix64_mix
from trajkit.llm.steps import repartition_round_robin
from trajkit.llm.words import split_at_offsets, concat_texts

PARCELS = "bucket int, records binary"
LOT_BYTES = 16 * 2**20

RecordBatches = Iterator[np.ndarray]


def make_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def pack_by_bucket(
    records: np.ndarray, keys: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Hash-partition records into ``buckets`` by their 64-bit ``keys``, packed as rows of the ``PARCELS`` schema."""
    bucket = (splitmix64_mix(keys.astype(np.uint64)) % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket, kind="stable")
    bounds = run_boundaries(bucket[order])
    payloads = split_at_offsets(
        records.take(order).tobytes(), bounds * records.itemsize
    ).cast(pa.binary())
    return pa.record_batch(
        {"bucket": bucket[order[bounds[:-1]]].astype(np.int32), "records": payloads}
    )


def _iter_record_batches(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype, batch_bytes: int
) -> RecordBatches:
    buffer = bytearray()
    for batch in batches:
        buffer += concat_texts(batch["records"])[0]
        if len(buffer) >= batch_bytes:
            yield np.frombuffer(buffer, dtype)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, dtype)


def map_buckets(
    packed_df: DataFrame,
    dtype: np.dtype,
    func: Callable[[RecordBatches], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each bucket's records. They arrive in batches, so a skewed bucket can be reduced incrementally."""
    batch_bytes = LOT_BYTES

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(_iter_record_batches(batches, dtype, batch_bytes))

    return (
        repartition_round_robin(packed_df, "bucket")
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema)
    )
