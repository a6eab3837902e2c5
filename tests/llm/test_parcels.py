import numpy as np
import pyarrow as pa
import pytest

from trajkit.llm import parcels
from trajkit.llm.span_parcels import merge_packed_spans, pack_spans
from trajkit.llm.suffix_dedup import find_repeated_byte_spans


@pytest.fixture
def a_lot_per_parcel(spark, monkeypatch):
    monkeypatch.setattr(parcels, "LOT_BYTES", 1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize(("count", "buckets"), [(0, 5), (1000, 256), (1000, 10**7)])
def test_pack_by_bucket_preserves_records_and_bounds_row_count(count, buckets):
    records = np.arange(count) - 500
    packed = parcels.pack_by_bucket(records, records // 2, buckets)
    unpacked = [
        np.frombuffer(payload, np.int64).tolist()
        for payload in packed["records"].to_pylist()
    ]
    assert (
        len(packed) <= min(count, buckets)
        and sorted(sum(unpacked, [])) == records.tolist()
    )
    assert all(
        record ^ 1 in bucket_records
        for bucket_records in unpacked
        for record in bucket_records
    )


def test_merges_spans_when_bucket_is_split_across_batches(spark, a_lot_per_parcel):
    rng = np.random.default_rng(0)
    doc_ids = rng.integers(-3, 3, 200)
    starts = rng.integers(0, 200, 200)
    sizes = rng.integers(1, 9, 200)
    coverage = {doc_id: np.zeros(220, int) for doc_id in range(-3, 3)}
    for doc_id, start, size in zip(doc_ids, starts, sizes):
        coverage[doc_id][start : start + size] = 1
    batches = [
        pack_spans(*chunk, buckets=2)
        for chunk in np.split(np.array([doc_ids, starts, starts + sizes]), 10, 1)
    ]
    merged = merge_packed_spans(
        spark.createDataFrame(pa.Table.from_batches(batches)), "doc_id"
    ).collect()
    expected = {
        doc_id: np.flatnonzero(np.diff(mask, prepend=0)).tolist()
        for doc_id, mask in coverage.items()
    }
    assert {doc_id: np.ravel(spans).tolist() for doc_id, spans in merged} == expected


def test_finds_repeated_span_when_anchors_are_split_across_batches(
    spark, a_lot_per_parcel
):
    passage, unique_text = (
        np.random.default_rng(seed).bytes(75).hex() for seed in (0, 1)
    )
    rows = [(1, f"x{passage}x"), (2, unique_text), (3, f"yy{passage}y"), (4, passage)]
    actual = find_repeated_byte_spans(
        spark.createDataFrame(rows, "doc_id long, text string")
    ).collect()
    assert {row.doc_id: row.spans for row in actual} == {3: [(2, 152)], 4: [(0, 150)]}
