import numpy as np
import pytest

from tests.helpers import assert_same_rows, make_df, shard_row
from trajkit.models.scorers import BatchScorer, WordScorer
from trajkit.operators import skew
from trajkit.operators.scoring import score_pair_sides
from trajkit.operators.validation import parse_pairs_above_threshold
from trajkit.plans.evaluation import select_held_out_pairs
from trajkit.plans.scoring import backfill_scores, score_and_measure
from trajkit.queries import inputs
from trajkit.sources.tables import Tables


def test_python_model_is_called_in_batches(spark, out):
    def load_model():
        def predict(texts):
            if len(texts) > 3:
                raise ValueError("batch too large")
            return np.array([float(len(text)) for text in texts])

        return predict

    rows = [shard_row(i) for i in range(20)] + [shard_row(20, chosen=[])]
    result_df = score_and_measure(
        parse_pairs_above_threshold(make_df(spark, "shard_rows", rows)),
        BatchScorer(load_model, batch_size=3),
        out,
    )
    metrics = {
        row.scope: (row.num_eval, row.skipped, row.accuracy)
        for row in result_df.collect()
    }
    assert metrics == {
        "full": (21, 0, pytest.approx(20 / 21)),
        "first_turn": (20, 1, 1.0),
    }
    assert spark.read.parquet(f"{out}/scores").count() == 2 * 21 + 2 * 20


def test_scores_are_unchanged_when_vocabulary_is_too_large_to_broadcast(
    spark, awkward_dir, cluster_like, monkeypatch
):
    pairs_df = inputs.pairs(spark, awkward_dir)
    scorer = WordScorer(Tables(spark, awkward_dir)["scorer_weights"])
    broadcast_scores_df = score_pair_sides(pairs_df, scorer)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(score_pair_sides(pairs_df, scorer), broadcast_scores_df)


def test_word_scorer_without_context_limit_scores_full_text(spark):
    weights_df = make_df(spark, "scorer_weights", [{"word": "late", "weight": 5001.0}])
    texts_df = spark.createDataFrame([(1, "filler " * 5000 + "late")], ["id", "text"])
    assert tuple(WordScorer(weights_df).score(texts_df).first()) == (1, 4096, 0.0)
    assert tuple(WordScorer(weights_df, context=None).score(texts_df).first()) == (
        1,
        5001,
        1.0,
    )


def test_batch_and_word_scorers_use_same_context_window(spark):
    def load_model():
        return lambda texts: np.array(
            [text.split().count("late") / max(len(text.split()), 1) for text in texts]
        )

    weights_df = make_df(spark, "scorer_weights", [{"word": "late", "weight": 1.0}])
    texts = [" \n filler\x85" * 4095 + "late " * 1906, "late", "", None]
    texts_df = spark.createDataFrame(list(enumerate(texts)), ["id", "text"])
    scored_df = BatchScorer(load_model).score(texts_df)
    assert_same_rows(scored_df, WordScorer(weights_df).score(texts_df))
    assert tuple(scored_df.first()) == (0, 4096, 1 / 4096)


def test_backfill_rerun_does_not_recompute_scores(spark, awkward_dir, out):
    def load_model():
        raise RuntimeError("the model must not be needed")

    logs = Tables(spark, awkward_dir)
    test_df = select_held_out_pairs(inputs.pairs(spark, awkward_dir))
    first_result = backfill_scores(
        logs, test_df, WordScorer(logs["scorer_weights"]), out
    ).toArrow()
    assert set(first_result["origin"].to_pylist()) == {"logged", "computed"}
    assert_same_rows(
        backfill_scores(logs, test_df, BatchScorer(load_model), out), first_result
    )
