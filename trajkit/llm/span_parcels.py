"""Merge spans in packed form, for when they are too dense (one per few dozen bytes of corpus) to store one per row."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trajkit.llm.arrays import sizes_to_group_ids, run_boundaries
from trajkit.llm.parcels import RecordBatches, pack_by_bucket, map_buckets, make_records

_SPAN_DTYPE = np.dtype([("document", "<i8"), ("start", "<i4"), ("end", "<i4")])


def pack_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, buckets: int
) -> pa.RecordBatch:
    return pack_by_bucket(
        make_records(_SPAN_DTYPE, doc_ids, starts, ends), doc_ids, buckets
    )


def _merge_overlapping(spans: np.ndarray) -> np.ndarray:
    spans = spans.take(np.lexsort((spans["start"], spans["document"])))
    # Offset each document into a disjoint range so that a single running maximum of the ends works for all of them.
    doc_offsets = sizes_to_group_ids(np.diff(run_boundaries(spans["document"]))) << 32
    running_max_end = np.maximum.accumulate(doc_offsets + spans["end"])
    group_starts = np.flatnonzero(
        doc_offsets + spans["start"] > np.append(-1, running_max_end[:-1])
    )
    merged = spans.take(group_starts)
    merged["end"] = np.maximum.reduceat(spans["end"], group_starts)
    return merged


def merge_packed_spans(packed_df: DataFrame, doc_id_col: str) -> DataFrame:
    """Merge overlapping or adjacent spans in the output of ``pack_spans`` into a sorted ``spans`` array per document."""

    def merge_bucket(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        spans = np.empty(0, _SPAN_DTYPE)
        for batch in batches:
            spans = _merge_overlapping(np.concatenate([spans, batch]))
        bounds = run_boundaries(spans["document"]).astype(np.int32)
        span_structs = pa.StructArray.from_arrays(
            [spans["start"].copy(), spans["end"].copy()], ["start", "end"]
        )
        doc_ids = spans["document"][bounds[:-1]]
        yield pa.record_batch(
            {
                doc_id_col: doc_ids,
                "spans": pa.ListArray.from_arrays(bounds, span_structs),
            }
        )

    return map_buckets(
        packed_df,
        _SPAN_DTYPE,
        merge_bucket,
        f"{doc_id_col} long, spans array<struct<start: int, end: int>>",
    )
