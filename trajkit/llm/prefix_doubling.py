"""Suffix sorting by prefix doubling (Manber and Myers, 1993) with discarding (Dementiev et al., 2008).

Two suffixes share their first ``width + offset`` bytes if and only if they have the same rank pair: their own rank at
``width``, and the rank of the suffix ``offset`` positions later. Each round therefore sorts positions by that pair and
assigns a new rank to each group of equal pairs. A suffix with a unique pair can never tie again, so it is discarded.

A group's rank is its earliest position, since deduplication does not need lexicographic order. Within a duplicated
passage, ranks then increase in step with positions, so ``lag = position - rank`` is constant and one ``position_sets``
row holds up to 64 (position, rank) pairs.

Tasks build the rank pairs within blocks of neighbouring positions. Sorting and reranking run in Spark SQL.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, expr, zeroifnull

from trajkit.llm.arrays import run_boundaries
from trajkit.llm.parcels import (
    PARCELS,
    RecordBatches,
    pack_by_bucket,
    map_buckets,
    make_records,
)
from trajkit.llm.position_sets import (
    CELL_SIZE,
    shift_positions,
    intersect_positions,
    sets_to_runs,
    runs_to_sets,
)
from trajkit.llm.steps import compute_num_buckets, settle
from trajkit.operators.skew import salted_join
from trajkit.sources.scratch import release_materialized

_PAIR_KEYS = ["cell", "gap"]
_BLOCK_SIZE = 64 * CELL_SIZE
_RUNS_PER_BUCKET = 2**18
# ``is_guest`` marks a run replicated from another block, used only to look up the second rank of a pair.
_RUN_DTYPE = np.dtype(
    [("start", "<i8"), ("count", "u1"), ("lag", "<i8"), ("is_guest", "?")]
)


def _partition_by_block(
    ranks: pa.RecordBatch, offset: int, num_buckets: int
) -> pa.RecordBatch:
    """Route each run to its own block, and replicate it to the blocks ``offset`` positions earlier."""
    rows, starts, ends = sets_to_runs(ranks)
    block = starts // _BLOCK_SIZE
    upper = (ends - 1 - offset) // _BLOCK_SIZE
    lower = (starts - offset) // _BLOCK_SIZE
    replica, run = np.nonzero(
        [np.ones(len(block), bool), upper != block, lower != upper]
    )
    runs = make_records(
        _RUN_DTYPE,
        starts[run],
        (ends - starts)[run],
        ranks["lag"].to_numpy()[rows[run]],
        replica > 0,
    )
    return pack_by_bucket(
        runs, np.array([block, upper, lower])[replica, run], num_buckets
    )


def _intersect_shifted_runs(runs: np.ndarray, offset: int) -> pa.RecordBatch:
    """Intersect the runs with a copy shifted back by ``offset``. Each overlap begins at the start of one of its runs."""
    runs = runs.take(np.lexsort((runs["is_guest"], runs["start"])))
    runs = runs.take(run_boundaries(runs["start"])[:-1])
    starts = runs["start"].copy()
    ends = runs["start"] + runs["count"]
    lags = runs["lag"]
    splits = np.sort(np.append(starts, starts - offset), kind="stable")
    splits = splits[run_boundaries(splits)[:-1]]
    left, right = (
        np.searchsorted(starts, positions, "right") - 1
        for positions in (splits, splits + offset)
    )
    stops = np.minimum(ends[left], ends[right] - offset)
    valid = (left >= 0) & (stops > splits) & ~runs["is_guest"][left]
    lag = lags[left[valid]]
    return runs_to_sets(
        splits[valid] - lag, stops[valid] - lag, gap=lag - lags[right[valid]], lag=lag
    )


def _build_rank_pairs(ranks: DataFrame, offset: int) -> DataFrame:
    """Return the rank pair of each position for which the suffix ``offset`` positions later is also still tied.

    In the result, ``cell`` and ``mask`` encode the first rank, ``gap`` encodes the second relative to the first, and
    adding ``lag`` to the first rank recovers the position.
    """
    num_runs = ranks.selectExpr("sum(bit_count(mask & ~shiftleft(mask, 1)))").first()[0]
    num_buckets = compute_num_buckets(ranks, num_runs, _RUNS_PER_BUCKET)

    def route_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_partition_by_block(batch, offset, num_buckets) for batch in batches)

    def pair_runs(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        yield _intersect_shifted_runs(np.concatenate(list(batches)), offset)

    return map_buckets(
        ranks.mapInArrow(route_runs, PARCELS),
        _RUN_DTYPE,
        pair_runs,
        "gap long, lag long, cell long, mask long",
    )


def _find_group_heads(pairs: DataFrame) -> DataFrame:
    """Find the earliest position of each rank pair shared by several positions.

    ``head_lag`` is that position's lag, and ``leads`` is the mask of pairs for which it is the earliest. Copies of a
    passage are aggregated into one row before the sort, however many there are.
    """
    grouped = pairs.groupBy(*_PAIR_KEYS, "mask").agg(
        F.min("lag").alias("head_lag"), count("*").alias("copies")
    )
    lag_window = Window.partitionBy(*_PAIR_KEYS).orderBy("head_lag")
    seen = zeroifnull(
        bit_or("mask").over(lag_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    tied = bit_or(expr("if(copies > 1, mask, mask & seen)")).over(
        Window.partitionBy(*_PAIR_KEYS)
    )
    flagged = grouped.withColumn("seen", seen).withColumn("tied", tied)
    return flagged.selectExpr(
        *_PAIR_KEYS, "head_lag", "mask & ~seen & tied AS leads"
    ).filter(col("leads") != 0)


def _rerank_pairs(pairs: DataFrame) -> DataFrame:
    tied_pairs = intersect_positions(
        salted_join(pairs, _find_group_heads(pairs), _PAIR_KEYS, ["lag"]), "leads"
    )
    return shift_positions(tied_pairs, col("lag")).selectExpr(
        "cell", "lag - head_lag AS lag", "mask"
    )


def rank_by_prefix_doubling(
    ranks: DataFrame, width: int, target_width: int
) -> DataFrame:
    """Extend the materialised ``ranks`` from ``width`` to ``target_width`` bytes, releasing the input once consumed.

    Returns every position whose substring of that length also occurs elsewhere, with the ``lag`` back to its first
    occurrence. The last round uses a shorter offset, so the two halves overlap. Stops early once no ties remain.
    """
    while width < target_width and not ranks.isEmpty():
        offset = min(width, target_width - width)
        pairs = settle(_build_rank_pairs(ranks, offset))
        release_materialized(ranks)
        ranks = settle(_rerank_pairs(pairs))
        width = width + offset
        release_materialized(pairs)
    return ranks
