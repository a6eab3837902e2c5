"""Test that results are unchanged when prefilters saturate and aggregates spill, as they do on large inputs."""

from pyspark.sql.functions import array_join, col, sequence

from tests.helpers import assert_same_rows
from trajkit.operators import overlap, skew
from trajkit.operators.losses import sum_entry_logprobs
from trajkit.queries import inputs


def make_sequential_replies(spark, start, end):
    return spark.range(start, end).select(
        array_join(sequence("id", col("id") + 9), " ").alias("reply")
    )


def test_prefilter_keeps_all_shared_ngrams_with_few_false_positives(spark):
    corpus_df = make_sequential_replies(spark, 0, 5000)
    texts_df = make_sequential_replies(spark, 4900, 6000)
    candidates_df = overlap.build_candidate_index(corpus_df, texts_df)
    assert candidates_df.intersect(overlap.build_ngram_index(texts_df)).count() == 102
    assert candidates_df.count() < 110


def test_saturated_prefilter_keeps_all_ngrams(spark, monkeypatch):
    monkeypatch.setattr(overlap, "NGRAMS_PER_SLOT", 10**9)
    corpus_df = make_sequential_replies(spark, 0, 300)
    texts_df = make_sequential_replies(spark, 200, 2000)
    assert_same_rows(
        overlap.build_candidate_index(corpus_df, texts_df),
        overlap.build_ngram_index(corpus_df),
    )


def test_false_positives_do_not_grow_with_input_and_drop_to_zero_with_partitioned_prefilter(
    spark, monkeypatch
):
    def make_unrelated_replies(count):
        return spark.range(count).selectExpr(
            "array_join(sequence(-20 * id - 1, -20 * id - 17), ' ') AS reply"
        )

    corpus_df = make_sequential_replies(spark, 0, 20_000)
    small_input_hits, large_input_hits = (
        overlap.build_candidate_index(corpus_df, make_unrelated_replies(count)).count()
        for count in (200, 20_000)
    )
    assert 100 < small_input_hits < 250 and 100 < large_input_hits < 250
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 2**20)
    assert (
        overlap.build_candidate_index(
            corpus_df,
            make_unrelated_replies(20_000).union(make_sequential_replies(spark, 5, 6)),
        ).count()
        == 3
    )


def test_training_entries_are_deduplicated_when_aggregation_spills(spark, sample_dir):
    logprobs_df = inputs.table(spark, sample_dir, "trainer_logprobs")
    expected = sum_entry_logprobs(logprobs_df).select("entry_id").toArrow()
    # Internal Spark setting that forces a hash aggregate to spill after a given number of rows.
    spill_conf_key = "spark.sql.TungstenAggregate.testFallbackStartsAt"
    spark.conf.set(spill_conf_key, "1, 997")
    try:
        actual = sum_entry_logprobs(
            logprobs_df.union(logprobs_df).coalesce(1)
        ).toArrow()
    finally:
        spark.conf.unset(spill_conf_key)
    assert_same_rows(actual.select(["entry_id"]), expected)
