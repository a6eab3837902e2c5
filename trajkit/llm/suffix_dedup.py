"""Exact substring deduplication (Lee et al., 2022): remove long repeated byte strings by sorting suffixes in Spark.

Most suffixes in a corpus are trivially unique because their anchor occurs nowhere else. These are filtered out first,
without affecting the result. The rest are ranked by their leading bytes and then by prefix doubling. A suffix that is
still tied with an earlier one at the length threshold marks the start of a repeat.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from trajkit.llm.anchors import MAX_WINDOW, AnchoredRuns
from trajkit.llm.arrays import sizes_to_offsets, sizes_to_group_ids, run_boundaries
from trajkit.llm.first_ranks import (
    CHUNK_BYTES_PER_BUCKET,
    split_into_chunks,
    compute_initial_ranks,
)
from trajkit.llm.parcels import (
    PARCELS,
    RecordBatches,
    pack_by_bucket,
    map_buckets,
    make_records,
)
from trajkit.llm.position_sets import sets_to_runs
from trajkit.llm.prefix_doubling import rank_by_prefix_doubling
from trajkit.llm.span_parcels import merge_packed_spans, pack_spans
from trajkit.llm.steps import (
    compute_num_buckets,
    select_id_and_text,
    settle,
    restore_doc_columns,
)
from trajkit.llm.words import (
    byte_lengths,
    split_at_offsets,
    concat_texts,
    extract_byte_ranges,
    split_batches,
)
from trajkit.operators.ranking import with_row_number
from trajkit.operators.relational import with_columns_evaluated_once
from trajkit.operators.skew import fits_broadcast
from trajkit.sources.scratch import release_materialized

_MAX_INITIAL_WIDTH = 32
_DOCUMENT_KEY = ["doc_id", "digest"]
_RUN_DTYPE = np.dtype(
    [
        ("anchor", "<i8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("end", "<i4"),
        ("is_known", "?"),
    ]
)
# Anchors and spans are much smaller than ranked strings, so their buckets cover this many times as much text.
_SPARSE_BUCKET_FACTOR = 8


def _text_digest() -> Column:
    """Hash the text to distinguish different texts that share an id."""
    return xxhash64(col("text").cast("string")).alias("digest")


def _broadcast_if_small(spans: DataFrame) -> DataFrame:
    """Broadcast the materialized spans if they are small enough, to avoid shuffling the texts."""
    return broadcast(spans) if fits_broadcast(spans, 80 + 32 * size("spans")) else spans


def _extract_anchored_spans(batch: pa.RecordBatch, length: int) -> np.ndarray:
    data, offsets = concat_texts(batch["text"])
    runs = AnchoredRuns.of(data, offsets, length, (length + 1) // 2)
    doc_ids = batch["doc_id"].to_numpy()[runs.texts]
    starts = runs.starts - offsets[runs.texts]
    anchor_ids = pa.array(runs.anchors).dictionary_encode().indices.to_numpy()
    # Dictionary encoding assigns ids in order of first occurrence.
    is_first = np.diff(np.maximum.accumulate(anchor_ids), prepend=-1) > 0

    # Later runs of an anchor are already known to be repeats. Merge adjacent ones and partition them by document, so
    # that duplicates do not skew any task.
    bounds = run_boundaries(runs.texts, np.where(is_first, anchor_ids, -1))
    first, last = bounds[:-1], bounds[1:] - 1
    partition_keys = np.where(is_first, runs.anchors, doc_ids)
    ends = starts + runs.counts + length - 1
    is_known_repeat = np.bincount(anchor_ids)[anchor_ids[first]] > 1
    return make_records(
        _RUN_DTYPE,
        partition_keys[first],
        doc_ids[first],
        starts[first],
        ends[last],
        is_known_repeat,
    )


def _find_candidate_spans(texts: DataFrame, length: int, num_buckets: int) -> DataFrame:
    """Return, per ``doc_id``, the ``spans`` covering all substrings whose anchor occurs more than once in the corpus."""

    def pack_anchored_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            runs = _extract_anchored_spans(batch, length)
            yield pack_by_bucket(runs, runs["anchor"], num_buckets)

    def find_repeated_anchors(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        """Carry only one run per anchor over to the next batch. Runs emitted more than once are merged downstream."""
        carryover = np.empty(0, _RUN_DTYPE)
        for batch in batches:
            runs = np.concatenate([carryover, batch])
            runs = runs.take(np.argsort(runs["anchor"]))
            bounds = run_boundaries(runs["anchor"])
            carryover = runs.take(bounds[:-1])
            run_counts = np.diff(bounds)
            repeated = runs.compress(
                runs["is_known"] | np.repeat(run_counts > 1, run_counts)
            )
            yield pack_spans(
                repeated["doc_id"], repeated["start"], repeated["end"], num_buckets
            )

    runs = texts.select("doc_id", "text").mapInArrow(pack_anchored_runs, PARCELS)
    return merge_packed_spans(
        map_buckets(runs, _RUN_DTYPE, find_repeated_anchors, PARCELS), "doc_id"
    )


def _find_covered_spans(
    repeats: DataFrame, length: int, stride: int, num_buckets: int
) -> DataFrame:
    """Return, per document ``origin``, the ``spans`` covered by the substrings starting at the given position sets."""

    def pack_covered_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, starts, ends = sets_to_runs(batch)
            origins = starts - starts % stride
            yield pack_spans(
                origins, starts - origins, ends - origins + length - 1, num_buckets
            )

    return merge_packed_spans(
        repeats.select("cell", "mask").mapInArrow(pack_covered_spans, PARCELS), "origin"
    )


def _span_bounds(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span."""
    starts, ends = (spans.flatten().field(name).to_numpy() for name in ("start", "end"))
    return (
        sizes_to_group_ids(spans.value_lengths().fill_null(0).to_numpy()),
        starts,
        ends,
    )


def _extract_candidate_chunks(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            (data, offsets), (row_idx, starts, ends) = concat_texts(
                batch["text"]
            ), _span_bounds(batch["spans"])
            # Texts with the same id share their spans, so a span may extend past the end of one of them.
            ends = np.minimum(ends, np.diff(offsets)[row_idx])
            row_idx, starts, ends = (
                values[ends - starts >= width] for values in (row_idx, starts, ends)
            )
            substrings = concat_texts(
                extract_byte_ranges(
                    data, offsets[row_idx] + starts, offsets[row_idx] + ends
                )
            )
            yield split_into_chunks(
                *substrings, batch["origin"].to_numpy()[row_idx] + starts, width
            )

    candidate_texts = texts.join(_broadcast_if_small(candidates), _DOCUMENT_KEY).select(
        "origin", "text", "spans"
    )
    return candidate_texts.mapInArrow(extract_chunks, "position long, text binary")


def find_repeated_byte_spans(
    docs: DataFrame, length: int = 100, bucket_bytes: int = CHUNK_BYTES_PER_BUCKET
) -> DataFrame:
    """Return ``doc_id``, ``digest`` and ``spans`` (the maximal runs of repeated bytes) for each text with repeats.

    A byte is repeated if it is covered by a substring of ``length`` bytes that also occurs earlier, either in a document
    with a smaller id or at a smaller offset in the same one. Substrings may overlap but never cross document boundaries.
    """
    if not 1 <= length <= MAX_WINDOW:
        raise ValueError(f"The length must lie between 1 and {MAX_WINDOW} bytes.")
    texts = select_id_and_text(docs, _text_digest()).dropna()
    doc_sizes = settle(
        texts.select(*_DOCUMENT_KEY, octet_length("text").alias("n_bytes")).distinct()
    )
    total_bytes = doc_sizes.select(F.sum("n_bytes")).first()[0] or 0
    num_buckets = compute_num_buckets(
        doc_sizes, total_bytes, _SPARSE_BUCKET_FACTOR * bucket_bytes
    )
    candidate_docs = settle(
        doc_sizes.join(
            _find_candidate_spans(texts, length, num_buckets).hint("merge"), "doc_id"
        )
    )
    # Assign global offsets in document order, with padding so that no rank pair crosses a document boundary.
    num_docs, max_bytes = candidate_docs.select(count("*"), F.max("n_bytes")).first()
    stride = (max_bytes or 0) + 1
    if (num_docs + 1) * stride >= 2**63:
        raise ValueError(
            f"{num_docs} documents of up to {max_bytes} bytes have more positions than 64 bits can count."
        )
    numbered = with_row_number(candidate_docs, [], _DOCUMENT_KEY, "number")
    candidates = settle(
        numbered.select(
            *_DOCUMENT_KEY, (col("number") * stride).alias("origin"), "spans"
        )
    )

    width = max(1, min(length // 3, _MAX_INITIAL_WIDTH))
    chunks = settle(_extract_candidate_chunks(texts, candidates, width))
    ranks = compute_initial_ranks(chunks, width, bucket_bytes)
    release_materialized(doc_sizes, candidate_docs, chunks)
    ranks = rank_by_prefix_doubling(ranks, width, length)

    covered_spans = _find_covered_spans(
        ranks.filter(col("lag") > 0), length, stride, num_buckets
    )
    spans = settle(
        candidates.drop("spans")
        .join(covered_spans.hint("merge"), "origin")
        .drop("origin")
    )
    release_materialized(candidates, ranks)
    return spans


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    (data, offsets), (row_idx, starts, ends) = concat_texts(texts), _span_bounds(spans)
    kept_bytes, _ = concat_texts(
        extract_byte_ranges(
            data,
            np.append(0, offsets[row_idx] + ends),
            np.append(offsets[row_idx] + starts, len(data)),
        )
    )
    n_removed = np.bincount(row_idx, ends - starts, len(texts)).astype(np.int64)
    return split_at_offsets(
        kept_bytes, sizes_to_offsets(byte_lengths(texts) - n_removed)
    ).cast(pa.binary())


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, bucket_bytes: int = CHUNK_BYTES_PER_BUCKET
) -> DataFrame:
    """Remove the spans found by ``find_repeated_byte_spans`` from the UTF-8 bytes of ``text``.

    Repeats are detected on the original input. Adds ``n_bytes`` (before removal), ``n_removed``, ``removed_spans`` and
    ``kept_bytes``, replacing any existing columns with those names; all other columns pass through. A span may split a
    multi-byte character: ``kept_bytes`` is exact, while ``text`` replaces the partial character with U+FFFD.

    Texts with nothing to remove, including null and empty ones, are unchanged; a null text counts as zero bytes. A very
    long text is processed in a single task, using about 10 times its size in memory. Rows with a null id are not
    modified and do not affect other rows. Duplicate rows count as one document and get the same result; different texts
    with the same id are ordered by their hash. Empty input produces empty output.
    """
    spans = _broadcast_if_small(find_repeated_byte_spans(docs, length, bucket_bytes))
    keyed_docs = docs.select(
        col("doc_id").cast("long"), _text_digest(), struct("*").alias("doc")
    )
    text = col("doc.text").cast("string")
    has_spans = isnotnull("spans")
    removed_spans = coalesce("spans", array())
    kept_bytes = arrow_udf(_remove_byte_spans, "binary")(
        when(has_spans, text.cast("binary")), "spans"
    )
    return restore_doc_columns(
        with_columns_evaluated_once(
            keyed_docs.join(spans, _DOCUMENT_KEY, "left"), rest=kept_bytes
        ),
        text=when(has_spans, make_valid_utf8(col("rest").cast("string"))).otherwise(
            text
        ),
        n_bytes=zeroifnull(octet_length(text)).cast("long"),
        n_removed=aggregate(
            removed_spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        removed_spans=removed_spans,
        kept_bytes=when(has_spans | text.isNull(), col("rest")).otherwise(
            text.cast("binary")
        ),
    )
