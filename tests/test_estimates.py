"""Tests that compare approximate queries with exact results."""

from itertools import accumulate
from math import comb

import pytest

from tests.helpers import records, run_duckdb_query
from trajkit.models.ngram_filter import NgramFilter
from trajkit.operators.accuracy import bootstrap_accuracy_interval
from trajkit.queries import (
    datasets,
    datasets_sql,
    generations,
    generations_sql,
    inputs,
    rewards,
    rewards_sql,
)


def test_distinct_ngram_estimates(spark, data_dir):
    exact = {}
    for text in records(inputs.texts(spark, data_dir).select("run_id", "reply")):
        tokens = text["reply"].split()
        for scope in (str(text["run_id"]), "all"):
            exact.setdefault((scope, 1), []).extend(tokens)
            exact.setdefault((scope, 2), []).extend(zip(tokens, tokens[1:]))
    for row in generations.approx_distinct_n(spark, data_dir).collect():
        ngrams = exact.pop((row.scope, row.n))
        assert row.unique_estimate <= row.total_ngrams == len(ngrams)
        assert row.unique_estimate == pytest.approx(len(set(ngrams)), rel=0.03)
        assert row.ratio_estimate == (
            row.unique_estimate / len(ngrams) if ngrams else 0
        )
    assert not exact


def test_quartile_estimates(spark, data_dir):
    lengths = records(run_duckdb_query(datasets_sql.SORTED_TOKEN_LENGTHS, data_dir))
    exact = {(row["source"], row["measure"]): row["sorted"] for row in lengths}
    for row in datasets.approx_length_profile(spark, data_dir).collect():
        values = exact.pop((row.source, row.measure))
        assert (row.pairs, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert row.mean_value == pytest.approx(sum(values) / len(values))
        for quartile, estimate in enumerate((row.p25, row.p50, row.p75), 1):
            index = quartile * len(values) // 4
            tolerance = len(values) // 100 + 1
            assert estimate in values[max(index - tolerance, 0) : index + tolerance + 1]
    assert not exact


def test_ngram_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    exact = {
        row["run_id"]: row
        for row in records(run_duckdb_query(generations_sql.TRAINING_OVERLAP, data_dir))
    }
    for row in generations.approx_training_overlap(spark, data_dir).collect():
        expected = exact.pop(row.run_id)
        assert row.generated_ngrams == expected["generated_ngrams"]
        assert (
            0
            <= row.matched_estimate - expected["matched_ngrams"]
            <= row.generated_ngrams / 1000 + 1
        )
    assert not exact


def test_ngram_filter_false_positive_rate_at_capacity(spark, out):
    def make_replies_df(start):
        return spark.range(start, start + 200_000).selectExpr(
            "1L AS run_id", "string(id) AS reply"
        )

    NgramFilter.build(make_replies_df(0), n=1).save(out)
    ngram_filter = NgramFilter.load(spark, out)
    assert {dtype for _, dtype in ngram_filter.blocks.dtypes} == {"bigint"}
    assert (
        100_000
        <= ngram_filter.overlap(make_replies_df(100_000)).first().matched_estimate
        <= 100_010
    )


def test_bootstrap_interval_matches_exact_binomial_quantiles(spark):
    run_counts = [
        (1, 0),
        (1, 1),
        (2, 1),
        (10, 10),
        (30, 1),
        (30, 29),
        (57, 31),
        (2000, 1400),
    ]
    rows = [
        (run_id, float(i < correct), 0.5)
        for run_id, (n, correct) in enumerate(run_counts)
        for i in range(n)
    ]
    intervals_df = bootstrap_accuracy_interval(
        spark.createDataFrame(rows, ["run_id", "chosen_score", "rejected_score"])
    )
    for row, (n, correct) in zip(
        intervals_df.orderBy("run_id").collect(), run_counts, strict=True
    ):
        cumulative_counts = list(
            accumulate(
                comb(n, k) * correct**k * (n - correct) ** (n - k) for k in range(n + 1)
            )
        )
        low, high = (
            next(
                k
                for k in range(n + 1)
                if 40 * cumulative_counts[k] >= numerator * cumulative_counts[-1]
            )
            for numerator in (1, 39)
        )
        assert tuple(row)[1:] == (n, correct / n, low / n, high / n)


def test_bootstrap_query_interval_contains_accuracy(spark, data_dir):
    point_estimates = records(
        run_duckdb_query(rewards_sql.REWARD_ACCURACY_FULL, data_dir)
    )
    intervals = rewards.accuracy_bootstrap(spark, data_dir).collect()
    assert {tuple(row)[:3] for row in intervals} == {
        tuple(row.values())[:3] for row in point_estimates if row["num_eval"]
    }
    assert all(0 <= row.ci_low <= row.accuracy <= row.ci_high <= 1 for row in intervals)
