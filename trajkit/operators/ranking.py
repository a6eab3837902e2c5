"""Ranks, running totals and lags over groups that are too large for one task.

A window function processes a whole group in one task. These operators split the sort order into ranges, apply the
window within each range, and combine the results using one summary row per range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lag,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from trajkit.functions.keys import sample_hash, shuffle_key
from trajkit.functions.numeric import or_zero
from trajkit.operators.relational import get_shuffle_partitions
from trajkit.sources.scratch import materialize

_BUCKETS_PER_TASK = 32
_POSITIONS_PER_BLOCK = 2**14


def with_shuffle_bucket(pairs: DataFrame, seed: int) -> DataFrame:
    """Add ``_bucket``, which splits the shuffled order into contiguous, equally likely ranges, several per task."""
    num_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(pairs)
    return pairs.withColumn(
        "_bucket", shiftright(sample_hash("pair_id", seed) * num_buckets, 32)
    )


def count_shuffle_buckets(pairs: DataFrame, group_col: str, seed: int) -> DataFrame:
    """Count the pairs in each bucket (``_inside``) and in all preceding buckets (``_before``), per group."""
    bucket_counts = (
        with_shuffle_bucket(pairs, seed)
        .groupBy(group_col, "_bucket")
        .agg(count("*").alias("_inside"))
    )
    running_total = F.sum("_inside").over(
        Window.partitionBy(group_col).orderBy("_bucket")
    )
    return bucket_counts.withColumn("_before", running_total - col("_inside"))


def with_shuffle_rank(
    pairs: DataFrame,
    bucket_counts: DataFrame,
    group_col: str,
    seed: int,
    output_col: str,
) -> DataFrame:
    """Rank each group's pairs from 1 in shuffled order. ``pairs`` must contain whole buckets of ``bucket_counts``."""
    bucket_window = Window.partitionBy(group_col, "_bucket").orderBy(
        shuffle_key("pair_id", seed), "pair_id"
    )
    return (
        with_shuffle_bucket(pairs, seed)
        .withColumn(output_col, row_number().over(bucket_window))
        .join(
            bucket_counts.select(group_col, "_bucket", "_before"),
            [group_col, "_bucket"],
        )
        .select(*pairs.columns, (col("_before") + col(output_col)).alias(output_col))
    )


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Add the inclusive running total of ``weight`` per group as ``through``, and the group total as ``size``.

    ``order`` must have no ties. Range partitioning samples the input first, so materialize an input that is
    expensive to compute.
    """
    # Range boundaries are sampled randomly, so both consumers below must read the same materialized result.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order).withColumns(
            {
                "_range": spark_partition_id(),
                "_group": struct(*group_cols) if group_cols else lit(0),
            }
        )
    )
    group_window = Window.partitionBy("_group").orderBy("_range")
    preceding_total = (
        F.sum("_weight")
        .over(group_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before")
    )
    other_ranges_total = (
        F.sum("_weight").over(Window.partitionBy("_group")) - col("_weight")
    ).alias("_elsewhere")
    range_offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(F.sum(weight).alias("_weight"))
        .select("_group", "_range", preceding_total, other_ranges_total)
        .filter(col("_before").isNotNull() | (col("_elsewhere") != 0))
    )
    range_window = Window.partitionBy("_group", "_range")
    running_total = F.sum(weight).over(
        range_window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ) + or_zero("_before")
    group_total = F.sum(weight).over(range_window) + or_zero("_elsewhere")
    # Only a range's first and last groups can span other ranges, so at most two rows per range are broadcast.
    joined = partitioned.join(broadcast(range_offsets), ["_group", "_range"], "left")
    return joined.select(
        *df.columns, running_total.alias("through"), group_total.alias("size")
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add consecutive row numbers per group, starting at 1. An empty ``group_cols`` numbers the whole table."""
    return with_running_total(df, group_cols, order, lit(1)).select(
        *df.columns, col("through").alias(output_col)
    )


def with_previous(
    df: DataFrame, group_cols: Sequence[str], position_col: str, value_col: str
) -> DataFrame:
    """Add ``previous``, the position and value of the preceding row in the group, ordered by a 32-bit position."""
    entry = struct(position_col, value_col)
    blocks = df.withColumn("_block", floor(col(position_col) / _POSITIONS_PER_BLOCK))
    previous_block_entries = (
        blocks.groupBy(*group_cols, "_block")
        .agg(F.max(entry).alias("_last"))
        .select(
            *group_cols,
            "_block",
            lag("_last")
            .over(Window.partitionBy(*group_cols).orderBy("_block"))
            .alias("_carried")
        )
    )
    return (
        blocks.withColumn(
            "_inside",
            lag(entry).over(
                Window.partitionBy(*group_cols, "_block").orderBy(position_col)
            ),
        )
        .join(previous_block_entries, [*group_cols, "_block"])
        .select(*df.columns, coalesce("_inside", "_carried").alias("previous"))
    )
