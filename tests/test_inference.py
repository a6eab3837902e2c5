"""Test the inference jobs with pluggable chat models, using synthetic turns."""

import shutil
from collections import Counter

import pyarrow as pa
import pytest

from tests.helpers import timestamp_at, shard_row, write_tables
from trajkit.models.scorers import WordScorer
from trajkit.plans.evaluation import evaluate
from trajkit.plans.inference import Models, generate_replies, score_with_models
from trajkit.queries import inputs
from trajkit.sources.tables import Tables


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    """Write four pairs that all prefer 'good' to 'bad', and three evaluation runs, one of which is invalid."""
    run = {
        "baseline": True,
        "model_name": "m",
        "profile": "local",
        "best_of_n": 0,
        "extra_metrics": False,
    }
    tuned = {
        "baseline": False,
        "checkpoint_path": "c",
        "reward_model": "judge",
        "best_of_n": 3,
        "extra_metrics": True,
    }
    runs = [run, run | tuned, run | {"best_of_n": 2}]
    return write_tables(
        tmp_path_factory.mktemp("inference"),
        shard_rows=[shard_row(i) for i in range(4)],
        eval_runs=[
            options | {"run_id": run_id, "started_at": timestamp_at(0)}
            for run_id, options in enumerate(runs, 1)
        ],
        scorer_weights=[{"word": "good", "weight": 1.0}],
    )


def test_logs_from_custom_models_can_be_evaluated(spark, small_dir, out):
    class StubModel:
        """Reply with the model name and sampling parameters. Only the checkpoint gives 'good' a higher logprob."""

        pad_token_id = 0

        def __init__(self, model_name, checkpoint_path):
            self.name = checkpoint_path or model_name

        def tokenize(self, conversations, limit):
            return pa.array(
                [[1, 1 + ("good" in str(turns))] for turns in conversations],
                pa.list_(pa.int32()),
            )

        def logprobs(self, sequences, starts):
            return pa.array(
                [
                    [(last == 2) * (self.name == "c") - 2.0]
                    for _, last in sequences.to_pylist()
                ]
            )

        def reply(self, prompts, seeds, sampling):
            text = f"{self.name} {sampling.temperature} {sampling.top_p} {sampling.max_new_tokens}"
            return self.tokenize(prompts, None), pa.repeat(text, len(prompts))

        def rewards(self, sequences):
            return [last - 1.0 for _, last in sequences.to_pylist()]

        def embed(self, texts):
            return [[float(len(text))] for text in texts]

    tables = Tables(spark, small_dir)
    test_pairs = inputs.pairs(spark, small_dir)
    generations = generate_replies(
        tables["eval_runs"], test_pairs, StubModel, out, batch_size=3
    )
    assert {row.reply for row in generations.collect()} == {
        "m 0.7 0.9 512",
        "c 0.7 0.9 512",
        "c 0.8 0.95 512",
    }
    expected_counts = {
        (1, "sample"): 4,
        (2, "sample"): 4,
        (2, "best_of_n"): 12,
        (2, "diversity"): 32,
    }
    assert (
        Counter(
            (row.run_id, row.kind)
            for row in generations.dropDuplicates(["gen_id"]).collect()
        )
        == expected_counts
    )

    models = Models(
        StubModel,
        lambda name: StubModel(name, None),
        WordScorer(tables["scorer_weights"]),
    )
    logs = score_with_models(tables["eval_runs"], test_pairs, generations, models, out)
    expected_sizes = {"eval_logprobs": 8, "pair_scores": 20, "generation_scores": 16}
    expected_sizes |= {"tone_predictions": 32, "text_features": 36}
    assert {name: logs[name].count() for name in expected_sizes} == expected_sizes

    shutil.copy(tables.path("eval_runs"), out)
    runs = (
        evaluate(logs, test_pairs)
        .runs.orderBy("run_id")
        .select("implicit_accuracy", "full_accuracy", "mean_spread")
    )
    assert runs.collect() == [(0, None, None), (1, 1, 0), (None, None, None)]
