import hashlib
import math

import pytest
from pyspark.sql.functions import count_if

from trajkit.operators import split
from trajkit.operators.split import (
    SplitRule,
    take_pairs_per_split,
    stable_split_label,
    with_split,
    with_split_rank,
)


def ids(spark, count, partitions=3):
    return spark.range(-2, count - 2, numPartitions=partitions).toDF("pair_id")


def reference_split(count, rule):
    sorted_ids = sorted(
        range(-2, count - 2),
        key=lambda pair_id: hashlib.md5(f"{rule.seed}:{pair_id}".encode()).digest(),
    )
    test_size = math.ceil(count * rule.test_share)
    splits = {"test": sorted_ids[:test_size], "train": sorted_ids[test_size:]}
    return {
        (pair_id, name, rank)
        for name, pair_ids in splits.items()
        for rank, pair_id in enumerate(pair_ids, 1)
    }


@pytest.mark.parametrize(
    ("count", "rule"),
    [
        (0, SplitRule()),
        (1, SplitRule()),
        (60, SplitRule()),
        (61, SplitRule()),
        (50, SplitRule(0.0)),
        (50, SplitRule(1.0)),
        (30_000, SplitRule(0.3, seed=7)),
    ],
)
def test_split_and_ranks_match_reference_sort(spark, count, rule):
    ranked_df = with_split_rank(with_split(ids(spark, count), rule), rule.seed)
    assert set(ranked_df.collect()) == reference_split(count, rule)


def test_cutoff_search_subdivides_buckets_too_large_to_collect(spark, monkeypatch):
    monkeypatch.setattr(split, "_MAX_FETCHED_KEYS", 0)
    expected = {
        (pair_id, name) for pair_id, name, _ in reference_split(100_000, SplitRule())
    }
    assert set(with_split(ids(spark, 100_000, partitions=11)).collect()) == expected


@pytest.mark.parametrize("count", [0, 3, 40])
def test_take_pairs_returns_first_n_of_each_split(spark, count):
    expected = {row for row in reference_split(500, SplitRule()) if row[2] <= count}
    assert set(take_pairs_per_split(ids(spark, 500), count).collect()) == expected


def test_take_pairs_uses_bucketed_ranking_for_large_counts(spark):
    rule = SplitRule(0.5)
    first_pairs_df = take_pairs_per_split(ids(spark, 12_000), 5000, rule)
    assert set(first_pairs_df.collect()) == {
        row for row in reference_split(12_000, rule) if row[2] <= 5000
    }
    assert first_pairs_df.dtypes == take_pairs_per_split(ids(spark, 10), 1, rule).dtypes


def test_stable_split_approximates_test_share(spark):
    test_size = (
        ids(spark, 20_000)
        .select(count_if(stable_split_label(SplitRule(0.2)) == "test"))
        .first()[0]
    )
    assert test_size == pytest.approx(4000, rel=0.05)


def test_rejects_test_share_above_one():
    with pytest.raises(ValueError, match="between 0 and 1"):
        SplitRule(5)
