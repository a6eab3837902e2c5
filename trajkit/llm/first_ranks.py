"""Initial ranks for prefix doubling, computed from the byte n-gram that starts at each position.

One row per position would be dozens of times larger than the text, so the bytes are shuffled in bulk. Texts are split
with content-defined chunking, and only the first occurrence of each distinct chunk is ranked. Consecutive n-grams that
share an anchor form a segment, and segments are bucketed by anchor. Hashes are used only for partitioning; n-grams are
always compared by their bytes.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, length, lit, sequence

from trajkit.llm.anchors import AnchoredRuns
from trajkit.llm.arrays import (
    sizes_to_group_ids,
    concat_ranges,
    run_boundaries,
    min_per_group,
)
from trajkit.llm.parcels import (
    PARCELS,
    RecordBatches,
    pack_by_bucket,
    map_buckets,
    make_records,
)
from trajkit.llm.position_sets import (
    shift_positions,
    align_to_cells,
    runs_to_sets,
    union_positions,
)
from trajkit.llm.steps import compute_num_buckets, settle
from trajkit.llm.words import concat_texts, extract_byte_ranges, split_batches
from trajkit.operators import skew
from trajkit.sources.scratch import release_materialized

CHUNK_BYTES_PER_BUCKET = 2 * 2**20

# The average chunk is about half this long.
_CHUNKING_WINDOW = 256
# Anchors outside this many most frequent ones hold too small a share of the segments to skew a bucket.
_MAX_HOT_ANCHORS = 2**18
# A run of `count` consecutive n-grams with the same `lag`, starting at `offset` within a chunk.
_RANK_DTYPE = np.dtype(
    [("first", "<i8"), ("offset", "<i4"), ("count", "u1"), ("lag", "<i8")]
)


def split_into_chunks(
    data: bytes, offsets: np.ndarray, positions: np.ndarray, width: int
) -> pa.RecordBatch:
    """Split texts into chunks (``position``, ``text``) that together contain each ``width``-byte n-gram exactly once.

    ``offsets`` delimits the texts in ``data``, and ``positions`` gives their global start positions. Every text must
    be at least ``width`` bytes long.
    """
    starts = np.union1d(
        offsets[:-1],
        AnchoredRuns.of(data, offsets, width + _CHUNKING_WINDOW, width).starts,
    )
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts, len(data))[1:] + width - 1, offsets[text_idx + 1]
    )
    chunk_positions = positions[text_idx] + starts - offsets[text_idx]
    return pa.record_batch(
        {"position": chunk_positions, "text": extract_byte_ranges(data, starts, ends)}
    )


def _pieces(
    chunks: DataFrame, width: int, anchor_filter: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Split chunks into segments, keeping those whose ``anchor`` passes ``anchor_filter``.

    Each row's ``text`` holds consecutive n-grams, starting at ``offset`` in the chunk identified by ``first``.
    """

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, offsets = concat_texts(batch["text"])
            runs = AnchoredRuns.of(data, offsets, width, (width + 1) // 2)
            runs = runs.only(anchor_filter(runs.anchors))
            yield pa.record_batch(
                {
                    "anchor": runs.anchors,
                    "first": batch["first"].take(runs.texts),
                    "offset": (runs.starts - offsets[runs.texts]).astype(np.int32),
                    "text": extract_byte_ranges(
                        data, runs.starts, runs.starts + runs.counts + width - 1
                    ),
                }
            )

    return chunks.mapInArrow(
        extract_segments, "anchor long, first long, offset int, text binary"
    )


def _find_hot_anchors(chunks: DataFrame, width: int, bucket_bytes: float) -> np.ndarray:
    """Estimate from a sample which anchors fill a quarter of a bucket. This affects the query plan, never the ranks."""
    sample = _pieces(
        chunks.sample(skew.SAMPLED_SHARE, seed=0),
        width,
        lambda anchors: np.ones(len(anchors), bool),
    )
    # A new segment starts roughly every width / 4 bytes.
    hot_threshold = max(skew.HOT_KEY_ROWS, bucket_bytes / width)
    frequent = (
        sample.groupBy("anchor")
        .count()
        .filter(col("count") > hot_threshold * skew.SAMPLED_SHARE)
    )
    return (
        frequent.orderBy(desc("count"))
        .limit(_MAX_HOT_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
    )


def _rank_bucket(segments: np.ndarray, width: int) -> np.ndarray:
    first = segments["first"]
    counts = segments["count"].astype(np.int64)
    texts = segments["text"]
    segment_ids = sizes_to_group_ids(counts)
    offset = concat_ranges(segments["offset"], counts)
    # Equal n-grams share an anchor, so an n-gram whose anchor is unique is its own first occurrence.
    _, anchor_ids, anchor_counts = np.unique(
        segments["anchor"], return_inverse=True, return_counts=True
    )
    candidates = np.flatnonzero((anchor_counts > 1)[anchor_ids][segment_ids])
    segment_idx = segment_ids[candidates]
    ngrams = sliding_window_view(texts, width, axis=1)[
        segment_idx, offset[candidates] - segments["offset"][segment_idx]
    ]
    ngrams = pa.Array.from_buffers(
        pa.binary(width), len(candidates), [None, pa.py_buffer(ngrams.tobytes())]
    )
    ngram_ids = ngrams.dictionary_encode().indices.to_numpy()
    position = first[segment_idx] + offset[candidates]
    lag = np.zeros(len(segment_ids), np.int64)
    lag[candidates] = position - min_per_group(ngram_ids, position)[ngram_ids]
    runs = run_boundaries(segment_ids, lag)
    return make_records(
        _RANK_DTYPE,
        first[segment_ids[runs[:-1]]],
        offset[runs[:-1]],
        np.diff(runs),
        lag[runs[:-1]],
    )


def _to_position_sets(ranked: np.ndarray) -> pa.RecordBatch:
    """Convert rank records to position sets, with one row per cell, chunk and lag."""
    ranked = ranked.take(np.argsort(ranked["first"] + ranked["offset"]))
    starts = ranked["first"] + ranked["offset"]
    counts = ranked["count"].astype(np.int64)
    # Within a contiguous range, a record's start minus the number of preceding n-grams is constant.
    run_starts = run_boundaries(
        ranked["first"], ranked["lag"], starts + counts - np.cumsum(counts)
    )[:-1]
    ends = starts[run_starts] + np.add.reduceat(counts, run_starts)
    return runs_to_sets(
        starts[run_starts],
        ends,
        first=ranked["first"][run_starts],
        lag=ranked["lag"][run_starts],
    )


def _rank_by_bucket(
    chunks: DataFrame, width: int, hot_anchors: np.ndarray, num_buckets: int
) -> DataFrame:
    """Rank segments bucketed by anchor, excluding ``hot_anchors``, then repartition the ranks by chunk."""
    anchor_width = (width + 1) // 2
    max_length = 2 * width - anchor_width
    location_fields = [("first", "<i8"), ("offset", "<i4"), ("count", "u1")]
    segment_dtype = np.dtype(
        [("anchor", "<i4"), *location_fields, ("text", "u1", (max_length,))]
    )

    def pack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, offsets = concat_texts(batch["text"])
            runs = AnchoredRuns.of(data, offsets, width, anchor_width)
            runs = runs.only(~np.isin(runs.anchors, hot_anchors))
            texts = sliding_window_view(
                np.frombuffer(data + bytes(max_length), np.uint8), max_length
            )[runs.starts]
            chunk_positions = batch["first"].to_numpy()[runs.texts]
            starts = runs.starts - offsets[runs.texts]
            # The upper 32 bits of the hash are enough to find duplicate candidates within a bucket.
            segments = make_records(
                segment_dtype,
                runs.anchors >> 32,
                chunk_positions,
                starts,
                runs.counts,
                texts,
            )
            yield pack_by_bucket(segments, runs.anchors, num_buckets)

    def rank_segments(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        ranked = _rank_bucket(np.concatenate(list(batches)), width)
        yield pack_by_bucket(ranked, ranked["first"], num_buckets)

    def build_position_sets(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        return map(_to_position_sets, batches)

    ranked = map_buckets(
        chunks.mapInArrow(pack_segments, PARCELS), segment_dtype, rank_segments, PARCELS
    )
    return map_buckets(
        ranked,
        _RANK_DTYPE,
        build_position_sets,
        "first long, lag long, cell long, mask long",
    )


def _rank_hot_pieces(segments: DataFrame, width: int) -> DataFrame:
    """Rank the segments of hot anchors with one row per n-gram, which spreads the load and allows map-side combining."""
    step = explode(sequence(lit(0), length("text") - width))
    ngrams = segments.withColumn("step", step).selectExpr(
        "first",
        "bigint(offset + step) AS offset",
        f"substring(text, step + 1, {width}) AS text",
    )
    ranks = ngrams.groupBy("text").agg(
        F.min(col("first") + col("offset")).alias("rank")
    )
    ranked = skew.salted_join(ngrams, ranks, ["text"], ["first", "offset"])
    singleton_sets = ranked.selectExpr(
        "first", "offset", "1L AS mask", "first + offset - rank AS lag"
    )
    return union_positions(
        align_to_cells(singleton_sets, col("first") + col("offset")), "first", "lag"
    )


def compute_initial_ranks(
    chunks: DataFrame, width: int, bucket_bytes: int = CHUNK_BYTES_PER_BUCKET
) -> DataFrame:
    """Compute each position's ``lag``, the distance back to the first occurrence of its ``width``-byte n-gram.

    ``chunks`` is the materialised output of ``split_into_chunks``, and the result is in ``position_sets`` format. One
    bucket is used per ``bucket_bytes`` of distinct chunks.
    """
    distinct = settle(chunks.groupBy("text").agg(F.min("position").alias("first")))
    occurrences = settle(
        skew.salted_join(chunks, distinct, ["text"], ["position"]).select(
            "position", "first"
        )
    )

    total_bytes = distinct.select(F.sum(length("text"))).first()[0] or 0
    num_buckets = compute_num_buckets(distinct, total_bytes, bucket_bytes)
    hot_anchors = _find_hot_anchors(distinct, width, total_bytes / num_buckets)
    ranked = _rank_by_bucket(distinct, width, hot_anchors, num_buckets)
    if len(hot_anchors):
        ranked = ranked.union(
            _rank_hot_pieces(
                _pieces(distinct, width, lambda anchors: np.isin(anchors, hot_anchors)),
                width,
            )
        )
    distinct_ranks = settle(ranked)

    distance = col("position") - col("first")
    propagated = shift_positions(
        skew.salted_join(occurrences, distinct_ranks, ["first"], ["position"]), distance
    )
    ranks = settle(
        propagated.select("cell", (col("lag") + distance).alias("lag"), "mask")
    )
    release_materialized(distinct, occurrences, distinct_ranks)
    return ranks
