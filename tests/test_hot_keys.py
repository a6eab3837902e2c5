"""Test that skew-aware operators return the same results as a plain window or join."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tests.helpers import assert_same_rows, collect_shuffle_metrics
from trajkit.operators.best_of_n import count_scores, collect_score_lists
from trajkit.operators.ranking import with_previous, with_row_number, with_running_total
from trajkit.operators.relational import collect_in_pages
from trajkit.operators.skew import salted_join

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark, cluster_like):
    """Return a DataFrame in which half of the rows share one hot key."""
    key = when(col("id") % 2 == 0, 7).otherwise(col("id") % 101)
    return spark.range(NUM_ROWS).select(
        "id", key.alias("key"), pmod(F.hash("id"), 50).alias("amount")
    )


def max_partition_size(df):
    return (
        df.groupBy(spark_partition_id())
        .agg(count(df.columns[-1]).alias("n"))
        .agg(F.max("n"))
        .first()[0]
    )


@pytest.mark.parametrize("group", [[], ["key"]])
def test_row_number_matches_plain_window(skewed, group):
    order_by = [desc("amount"), "id"]
    numbered_df = with_row_number(skewed, group, order_by, "place")
    expected_col = row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    assert_same_rows(numbered_df, skewed.withColumn("place", expected_col))
    assert max_partition_size(numbered_df) < NUM_ROWS / 2


def test_running_total_matches_plain_window(skewed):
    window = Window.partitionBy("key")
    total = F.sum("amount")
    expected_df = skewed.withColumns(
        {"through": total.over(window.orderBy("id")), "size": total.over(window)}
    )
    assert_same_rows(
        with_running_total(skewed, ["key"], ["id"], col("amount")), expected_df
    )


def test_with_previous_matches_lag_across_empty_blocks(skewed):
    steps_df = skewed.withColumn("step", (col("id") * col("id") - 1000).cast("int"))
    lag_col = lag(struct("step", "amount")).over(
        Window.partitionBy("key").orderBy("step")
    )
    expected = steps_df.withColumn("previous", lag_col).orderBy("id").collect()
    assert (
        with_previous(steps_df, ["key"], "step", "amount").orderBy("id").collect()
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(80).select(
        col("id").alias("key"), (col("id") * 2).alias("label")
    )
    joined_df = salted_join(skewed, lookup_df, ["key"], ["id"], how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert max_partition_size(joined_df) < NUM_ROWS / 3


def test_hot_prompt_shuffles_only_distinct_scores(skewed):
    candidates = skewed.filter("key = 7").selectExpr(
        "1 AS run_id", "key AS pair_id", "double(amount) AS score", "id"
    )
    score_lists = collect_score_lists(count_scores(candidates.coalesce(2)))
    assert sum(collect_shuffle_metrics(score_lists, "shuffleRecordsWritten")) <= 3 * 50
    assert score_lists.first().all_scores == sorted(
        (row.score for row in candidates.collect()), reverse=True
    )
    batches = (
        count_scores(candidates.filter(condition))
        for condition in ("id < 999", "id >= 999")
    )
    assert (
        collect_score_lists(next(batches).union(next(batches))).collect()
        == score_lists.collect()
    )


def test_pagination_returns_each_row_once(spark):
    pages = [
        [row.id for row in page] for page in collect_in_pages(spark.range(6), "id", 3)
    ]
    assert pages == [[0, 1, 2], [3, 4, 5]]
