"""Test the fitted models against pure Python reference implementations and held-out data."""

import hashlib
import json
from collections import Counter
from pathlib import Path
from statistics import mean

import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, records
from trajkit.models.checkpoints import CheckpointManager
from trajkit.models.log_odds import RewardModel, ToneClassifier
from trajkit.models.policy import PolicySettings, fit_policy
from trajkit.operators.split import with_split
from trajkit.operators.tone import build_tone_examples
from trajkit.plans.baselines import train_reward_model, train_tone_classifier
from trajkit.queries import inputs, training
from trajkit.sources.tables import Tables


@pytest.fixture(scope="module")
def large_dir(sample_dir):
    """Return the path of a dataset with enough held-out rows for a meaningful accuracy estimate."""
    return str(Path(sample_dir).with_name("sf0.1"))


def reference_gradient_descent(pairs, num_updates):
    """Run gradient descent on the IPO loss (beta 0.3) in pure Python and return the history and final weights."""
    weights, history, target = Counter(), [], 1 / 0.6

    def iter_responses(pair):
        for side, sign in (("chosen", 1), ("rejected", -1)):
            yield sign, [
                word
                for turn in pair[side][len(pair["prompt"]) :]
                for word in (turn["content"] or "").split()
            ]

    def margin(pair):
        return sum(
            sign * sum(weights[word] for word in words) / len(words)
            for sign, words in iter_responses(pair)
            if words
        )

    train = [pair for pair in pairs if pair["split"] == "train"]
    for iteration in range(num_updates + 1):
        for split in ("train", "test"):
            margins = [margin(pair) for pair in pairs if pair["split"] == split]
            loss = mean((m - target) ** 2 for m in margins)
            accuracy = sum(m > 1e-9 for m in margins) / len(margins)
            metrics = {
                "pairs": len(margins),
                "mean_loss": loss,
                "reward_accuracy": accuracy,
            }
            history.append({"split": split, "iteration": iteration, **metrics})
        if iteration < num_updates:
            for pair, residual in [(pair, margin(pair) - target) for pair in train]:
                for sign, words in iter_responses(pair):
                    for word in words:
                        weights[word] -= (
                            20 * 2 * residual * sign / len(words) / len(train)
                        )
    return pa.Table.from_pylist(history), dict(weights)


def test_policy_history_matches_reference_gradient_descent(spark, sample_dir):
    expected, _ = reference_gradient_descent(
        records(with_split(inputs.pairs(spark, sample_dir))), 10
    )
    assert_same_rows(training.preference_policy_fit(spark, sample_dir), expected)


def test_policy_retains_latest_checkpoints_and_resumes_exactly(spark, awkward_dir, out):
    pairs = inputs.pairs(spark, awkward_dir)
    fit_policy(pairs, out, PolicySettings(updates=3, keep_checkpoints=2))
    assert sorted(path.name for path in Path(out).glob("checkpoint-*")) == [
        "checkpoint-2",
        "checkpoint-3",
    ]

    Path(out, "checkpoint-4", "weights").mkdir(parents=True)
    resumed = fit_policy(
        pairs,
        out,
        PolicySettings(updates=4),
        resume_from=CheckpointManager(spark, out).latest(),
    )
    history, weights = reference_gradient_descent(records(with_split(pairs)), 4)
    assert_same_rows(resumed, history)
    assert dict(spark.read.parquet(f"{out}/final").collect()) == pytest.approx(weights)


def test_resumed_fit_retains_five_checkpoints_and_preserves_other_fits(spark, out):
    def write_checkpoints(manager, steps):
        for step in steps:
            manager.finish(manager.begin(step), {})

    write_checkpoints(CheckpointManager(spark, out), [0])
    write_checkpoints(CheckpointManager(spark, out), range(1, 6))
    resumed = CheckpointManager(spark, out)
    assert resumed.resume(resumed.latest())["step"] == 5
    write_checkpoints(resumed, range(6, 9))
    assert sorted(path.name for path in Path(out).glob("checkpoint-*")) == [
        f"checkpoint-{step}" for step in "045678"
    ]


def test_reward_model_beats_chance_on_held_out_pairs(spark, large_dir, out):
    fit = train_reward_model(with_split(inputs.pairs(spark, large_dir)), out)
    assert fit.held_out["num_eval"] >= 400 and fit.held_out["accuracy"] >= 0.7
    assert json.loads(Path(out, "held_out.json").read_text()) == fit.held_out


def test_reward_model_depends_only_on_training_text(spark, awkward_dir):
    pairs = with_split(inputs.pairs(spark, awkward_dir))
    weights = dict(
        RewardModel.fit(
            pairs.filter("split = 'train'").repartition(5)
        ).weights.collect()
    )

    def score(turns):
        text = "\n".join(
            f"{turn['role'] or ''}: {turn['content'] or ''}" for turn in turns
        )
        return sum(weights.get(word, 0.0) for word in set(text.split()))

    test_pairs = records(pairs.filter("split = 'test'"))
    expected = {
        (pair["pair_id"], score(pair["chosen"]), score(pair["rejected"]))
        for pair in test_pairs
    }
    assert set(training.reward_model_fit(spark, awkward_dir).collect()) == expected


def test_tone_classifier_beats_chance_on_held_out_rows(spark, large_dir, out):
    tables = Tables(spark, large_dir)
    fit = train_tone_classifier(
        build_tone_examples(tables["generations"], tables["tone_predictions"]), out
    )
    assert fit.held_out["num_eval"] >= 1000 and fit.held_out["agreement"] >= 0.75


def test_tone_classifier_scores_every_generation_and_identical_replies_equally(
    spark, awkward_dir
):
    replies = {
        row["gen_id"]: row["reply"] or ""
        for row in records(Tables(spark, awkward_dir)["generations"])
    }
    predictions = training.tone_classifier_fit(spark, awkward_dir).collect()
    assert sorted(row.gen_id for row in predictions) == sorted(replies)
    assert len(
        {(replies[row.gen_id], row.informal_prob) for row in predictions}
    ) == len(set(replies.values()))
    assert all(
        row.held_out == (hashlib.md5(f"42:{row.gen_id}".encode()).hexdigest() < "4")
        for row in predictions
    )


def test_tone_classifier_without_labels_predicts_even_odds(spark):
    unlabelled_df = spark.createDataFrame(
        [(1, "some words", None)], "gen_id int, reply string, is_informal boolean"
    )
    assert (
        ToneClassifier.fit(unlabelled_df).predict(unlabelled_df).first().informal_prob
        == 0.5
    )
