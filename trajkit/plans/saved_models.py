"""Evaluate runs directly from their saved chat and reward models, without evaluation logs."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, lit, row_number, when

from trajkit.functions.numeric import exceeds, or_zero, ratio
from trajkit.functions.text import null_to_empty
from trajkit.functions.turns import append_reply
from trajkit.operators import inference
from trajkit.operators.accuracy import first_turn_delta, full_delta
from trajkit.operators.best_of_n import picks, summarise_score_spread
from trajkit.operators.conversations import with_first_turns
from trajkit.operators.inference import (
    MODEL_COLUMNS,
    ChatModel,
    RewardModel,
    ModelLoader,
)
from trajkit.operators.logs import RUN_PAIR_KEY, get_likelihood_scores
from trajkit.operators.runs import OK, cross_join_runs, uses_reward_model
from trajkit.sources.tables import save_table

CHAT = "chat"
REWARD = "reward"
TONE = "tone"
FEATURES = "features"
# Smaller differences between chosen and rejected are floating-point error and count as ties.
MIN_DELTA = 1e-9

_SUBJECTS = ("chosen", "rejected", "chosen_first", "rejected_first")
_REWARD_METRICS = (
    "full_accuracy",
    "full_mean_delta",
    "first_num_eval",
    "first_accuracy",
    "first_mean_delta",
)


class SavedModels(Protocol):
    """Interface for listing and loading saved models. ``kind`` is 'chat', 'reward', 'tone' or 'features'."""

    def paths(self, kind: str) -> Collection[str]:
        """Return the loadable paths of all valid models of this kind."""

    def load(self, kind: str, path: str) -> ChatModel | RewardModel:
        """Load a model. Called on the Python workers, once per model."""


def make_chat_loader(models: SavedModels) -> ModelLoader:
    return lambda model_name, checkpoint_path: models.load(
        CHAT, checkpoint_path or model_name
    )


def with_model_status(runs: DataFrame, models: SavedModels) -> DataFrame:
    """Update the ``status`` of validated runs, rejecting accepted runs whose chat or reward model is missing."""
    model_path = when(col("baseline"), col("model_name")).otherwise(
        col("checkpoint_path")
    )
    status = (
        when(col("status") != OK, col("status"))
        .when(~model_path.isin(*models.paths(CHAT)), "no_model")
        .when(
            uses_reward_model() & ~col("reward_model").isin(*models.paths(REWARD)),
            "no_judge",
        )
        .otherwise(OK)
    )
    return runs.withColumns(
        {"status": status, "checkpoint_path": null_to_empty("checkpoint_path")}
    )


def deduplicate_runs_by_model(runs: DataFrame, *model_cols: str) -> DataFrame:
    """Keep the lowest ``run_id`` per model. Runs that share a model have the same metrics, so only one is evaluated."""
    return runs.groupBy(*model_cols).agg(F.min("run_id").alias("run_id"))


def _count_implicit_wins(
    runs: DataFrame, test_pairs: DataFrame, models: SavedModels
) -> DataFrame:
    unique_runs = deduplicate_runs_by_model(runs, *MODEL_COLUMNS)
    likelihoods = get_likelihood_scores(
        inference.compute_side_logprobs(
            cross_join_runs(test_pairs, unique_runs), make_chat_loader(models)
        )
    )
    wins = count_if(exceeds(col("chosen_logprob") - col("rejected_logprob"), MIN_DELTA))
    return (
        likelihoods.groupBy("run_id")
        .agg(wins.alias("wins"))
        .join(unique_runs, "run_id")
        .drop("run_id")
    )


def _compute_reward_metrics(
    runs: DataFrame, test_pairs: DataFrame, models: SavedModels
) -> DataFrame:
    def build_metrics(scope: str, delta: Column) -> list[Column]:
        accuracy = ratio(count_if(exceeds(delta, MIN_DELTA)), count(delta))
        metrics = {
            "num_eval": count(delta),
            "accuracy": accuracy,
            "mean_delta": avg(delta),
        }
        return [value.alias(f"{scope}_{name}") for name, value in metrics.items()]

    pairs = cross_join_runs(
        with_first_turns(test_pairs),
        deduplicate_runs_by_model(runs.filter(uses_reward_model()), "reward_model"),
    )
    scores = inference.score_conversations(
        pairs, _SUBJECTS, partial(models.load, REWARD)
    )
    return scores.groupBy("reward_model").agg(
        *build_metrics("full", full_delta()),
        *build_metrics("first", first_turn_delta()),
    )


def evaluate_models(
    runs: DataFrame, test_pairs: DataFrame, models: SavedModels, out_dir: str
) -> DataFrame:
    """Return each of the validated ``runs`` with its ``status`` and its accuracies on ``test_pairs``.

    Runs that are rejected or missing a model get null metrics and do not block the others. Metrics for the evaluated
    runs are also written to ``<out_dir>/metrics`` in long format (run, metric, value).
    """
    runs = with_model_status(runs, models)
    is_accepted = col("status") == OK
    pair_count = lit(test_pairs.count()).cast("long")
    run_metrics = (
        runs.join(
            _count_implicit_wins(runs.filter(is_accepted), test_pairs, models),
            list(MODEL_COLUMNS),
            "left",
        )
        .join(
            _compute_reward_metrics(runs.filter(is_accepted), test_pairs, models),
            "reward_model",
            "left",
        )
        .select(
            "run_id",
            "status",
            when(is_accepted, pair_count).alias("num_eval"),
            when(is_accepted, ratio("wins", pair_count)).alias("implicit_accuracy"),
            *(
                when(is_accepted & uses_reward_model(), or_zero(name)).alias(name)
                for name in _REWARD_METRICS
            ),
        )
    )
    run_metrics = save_table(run_metrics, f"{out_dir}/runs")
    save_table(
        run_metrics.drop("status").unpivot("run_id", None, "metric", "value").dropna(),
        f"{out_dir}/metrics",
    )
    return run_metrics


@dataclass(frozen=True)
class BestOfNResult:
    """All scored replies with their rank (``place``), the best and worst reply per prompt, and the mean spread per run."""

    candidates: DataFrame
    picks: DataFrame
    summary: DataFrame


def run_best_of_n(
    runs: DataFrame,
    test_pairs: DataFrame,
    models: SavedModels,
    out_dir: str,
    seed: int = 0,
) -> BestOfNResult:
    """Generate ``best_of_n`` replies per test prompt for each accepted run, and rank them with the run's reward model.

    Replies are saved before scoring. Each reply is determined by the seed and its input, regardless of batching.
    """
    accepted_runs = with_model_status(runs, models).filter(col("status") == OK)
    run_options = accepted_runs.select(
        "run_id", *MODEL_COLUMNS, "reward_model", "best_of_n"
    )
    prompts = cross_join_runs(test_pairs.select("pair_id", "prompt"), run_options)
    generated = inference.drawn_replies(
        prompts, "best_of_n", col("best_of_n"), make_chat_loader(models), seed
    )
    replies = save_table(
        generated.drop(*MODEL_COLUMNS, "best_of_n", "kind"), f"{out_dir}/replies"
    )

    conversations = replies.withColumn(
        "conversation", append_reply(col("prompt"), col("reply"))
    ).drop("prompt")
    scored = inference.judged(
        conversations, RUN_PAIR_KEY, partial(models.load, REWARD)
    ).drop("reward_model")
    rank = row_number().over(
        Window.partitionBy(*RUN_PAIR_KEY).orderBy(desc("score"), "sample_no")
    )
    candidates = save_table(scored.withColumn("place", rank), f"{out_dir}/candidates")
    best_and_worst = save_table(picks(candidates), f"{out_dir}/best_of_n")
    return BestOfNResult(
        candidates,
        best_and_worst,
        save_table(summarise_score_spread(candidates), f"{out_dir}/summary"),
    )
