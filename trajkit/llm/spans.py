"""Operations on half-open ``[start, end)`` spans within documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, sort_array, struct


def merge_spans(spans_df: DataFrame, doc_id_col: str) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per document.

    A span starts a new group if it begins after the running maximum of the preceding ends, so the cost is one sort.
    """
    window = Window.partitionBy(doc_id_col).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    group_id = count_if("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        spans_df.withColumn("_opens", col("start") > prev_max_end)
        .withColumn("_number", group_id)
        .groupBy(doc_id_col, "_number")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(doc_id_col)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
