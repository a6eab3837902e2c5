"""Sets of text positions stored as bitmap rows: bit ``i`` of ``mask`` represents position ``64 * cell + i``.

A row's other columns apply to all of its positions, so up to 64 neighbouring positions with equal values share one row.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr

from trajkit.llm.arrays import (
    columns,
    sizes_to_group_ids,
    concat_ranges,
    run_boundaries,
)

CELL_SIZE = 64


def align_to_cells(df: DataFrame, origin: Column) -> DataFrame:
    """Realign masks that are relative to ``origin``, setting ``cell`` and ``mask``. A row may span two cells."""
    shift = "int(_origin & 63)"
    split_masks = expr(
        f"stack(2, _origin >> 6, mask << {shift}, (_origin >> 6) + 1, (mask >>> 1) >>> (63 - {shift})) AS (cell, mask)"
    )
    other_cols = [name for name in df.columns if name not in ("cell", "mask")]
    return (
        df.withColumn("_origin", origin)
        .select(*other_cols, split_masks)
        .filter(col("mask") != 0)
    )


def shift_positions(df: DataFrame, offset: Column | int) -> DataFrame:
    """Shift every position forward by ``offset``, preserving the other columns."""
    return align_to_cells(df, col("cell") * CELL_SIZE + offset)


def intersect_positions(df: DataFrame, mask_col: str) -> DataFrame:
    """Keep only the positions of each row that are also set in its ``mask_col`` column."""
    return (
        df.withColumn("mask", col("mask").bitwiseAND(col(mask_col)))
        .drop(mask_col)
        .filter(col("mask") != 0)
    )


def union_positions(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Merge the positions into one row per cell and combination of ``group_cols``."""
    return df.groupBy(*group_cols, "cell").agg(bit_or("mask").alias("mask"))


def sets_to_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and exclusive end of each run of consecutive positions. Called inside a task."""
    cells, masks = columns(batch, "cell", "mask")
    masks, one = masks.view(np.uint64), np.uint64(1)
    start_bits = masks & ~(masks << one)
    end_bits = masks & ~(masks >> one)
    rows, runs = np.flatnonzero(masks), [np.empty((3, 0), np.int64)]
    while len(rows):
        low, high = start_bits[rows], end_bits[rows]
        first, last = (
            cells[rows] * CELL_SIZE + np.bitwise_count((bits - one) & ~bits)
            for bits in (low, high)
        )
        runs.append(np.array([rows, first, last + 1]))
        start_bits[rows], end_bits[rows] = low & (low - one), high & (high - one)
        rows = rows[start_bits[rows] != 0]
    return tuple(np.hstack(runs))


def runs_to_sets(
    starts: np.ndarray, ends: np.ndarray, **values: np.ndarray
) -> pa.RecordBatch:
    """Convert runs back to position sets, with one row per cell and combination of ``values``."""
    cells_per_run = (ends - 1) // CELL_SIZE - starts // CELL_SIZE + 1
    run_ids = sizes_to_group_ids(cells_per_run)
    cells = concat_ranges(starts // CELL_SIZE, cells_per_run)
    margins = (
        starts[run_ids] - cells * CELL_SIZE,
        (cells + 1) * CELL_SIZE - ends[run_ids],
    )
    low_margin, high_margin = (
        np.maximum(margin, 0).astype(np.uint64) for margin in margins
    )
    masks = ((~np.uint64(0) << low_margin) & (~np.uint64(0) >> high_margin)).view(
        np.int64
    )
    keys = {name: run_values[run_ids] for name, run_values in values.items()} | {
        "cell": cells
    }
    order = np.lexsort(list(keys.values()))
    group_starts = run_boundaries(*(key[order] for key in keys.values()))[:-1]
    group_keys = {name: key[order[group_starts]] for name, key in keys.items()}
    return pa.record_batch(
        group_keys | {"mask": np.bitwise_or.reduceat(masks[order], group_starts)}
    )
