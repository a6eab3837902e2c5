"""Exact per-group order statistics, computed from cumulative histograms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from trajkit.operators.ranking import with_running_total
from trajkit.sources.scratch import materialize


def length_histogram(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``count``, the cumulative count ``through`` and the group total ``size`` per group and ``value``.

    Intended for text lengths. The window sees one row per distinct value, and d distinct lengths require about d^2/2
    characters of text, so window partitions stay small regardless of the row count.
    """
    group_window = Window.partitionBy(*group_cols)
    counts = df.groupBy(*group_cols, "value").count()
    total = F.sum("count")
    return counts.withColumns(
        {
            "through": total.over(group_window.orderBy("value")),
            "size": total.over(group_window),
        }
    )


def continuous_histogram(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build the ``length_histogram`` columns for high-cardinality values, from ``value`` and ``count`` rows."""
    return with_running_total(materialize(counts), group_cols, ["value"], col("count"))


def histogram_quartile(quartile: int) -> Column:
    """Return a histogram aggregate for the value at zero-based index ``floor(quartile * size / 4)``."""
    return F.min(when(4 * col("through") > quartile * col("size"), col("value")))


def histogram_mean() -> Column:
    """Return a histogram aggregate for the count-weighted mean of the values."""
    return F.sum(col("value") * col("count")) / F.sum("count")


def summarise_histogram(histogram: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the minimum, quartiles, maximum and mean per group, without interpolation."""
    return histogram.groupBy(*group_cols).agg(
        F.sum("count").alias("pairs"),
        F.min("value").alias("min_value"),
        *(
            histogram_quartile(quartile).alias(f"p{25 * quartile}")
            for quartile in (1, 2, 3)
        ),
        F.max("value").alias("max_value"),
        histogram_mean().alias("mean_value"),
    )
