"""Write the evaluation logs using pluggable models. The output directory can be read as a ``Tables``."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, greatest, lit, when

from trajkit.functions.turns import continuation_prefix, append_reply
from trajkit.models.scorers import BatchScorer
from trajkit.operators import inference
from trajkit.operators.conversations import extract_last_replies, with_first_turns
from trajkit.operators.logs import RUN_PAIR_KEY, get_diversity_texts
from trajkit.operators.relational import explode_columns
from trajkit.operators.runs import (
    OK,
    filter_accepted_runs,
    cross_join_runs,
    uses_reward_model,
)
from trajkit.operators.scoring import Scorer
from trajkit.operators.skew import salted_join
from trajkit.parallel import run_together
from trajkit.plans import saved_models
from trajkit.plans.saved_models import FEATURES, REWARD, TONE, SavedModels
from trajkit.sources.tables import Tables, save_table

_SUBJECTS = ("chosen", "rejected", "chosen_first", "rejected_first", "chosen_start")


@dataclass(frozen=True)
class Models:
    """The models used to produce the evaluation logs.

    ``load_chat`` loads a run's chat model, or the text encoder if no name is given. ``load_judge`` loads a run's reward
    model, and ``informality`` scores a reply with the probability that it is informal.
    """

    load_chat: inference.ModelLoader
    load_judge: Callable[[str], inference.RewardModel]
    informality: Scorer
    batch_size: int = inference.DEFAULT_BATCH_SIZE

    @classmethod
    def saved(
        cls, models: SavedModels, tone_classifier_path: str, encoder_path: str
    ) -> "Models":
        """Build from saved chat and reward models, plus the tone classifier and text encoder at the given paths."""
        for kind, path in ((TONE, tone_classifier_path), (FEATURES, encoder_path)):
            if path not in models.paths(kind):
                raise ValueError(f"There is no sound {kind} model at {path}.")
        load_chat = saved_models.make_chat_loader(models)
        return cls(
            lambda *names: (
                load_chat(*names) if any(names) else models.load(FEATURES, encoder_path)
            ),
            partial(models.load, REWARD),
            BatchScorer(
                lambda: models.load(TONE, tone_classifier_path).informality,
                inference.DEFAULT_BATCH_SIZE,
                context=None,
            ),
        )


def filter_runs_with_models(runs: DataFrame, models: SavedModels) -> DataFrame:
    """Filter validated runs to the accepted ones whose chat and reward models can be loaded."""
    return saved_models.with_model_status(runs, models).filter(col("status") == OK)


def generate_replies(
    runs: DataFrame,
    test_pairs: DataFrame,
    load_chat: inference.ModelLoader,
    out_dir: str,
    diversity_samples: int = inference.DIVERSITY_SAMPLES,
    batch_size: int = inference.REPLY_BATCH_SIZE,
) -> DataFrame:
    """Write and return ``generations``: each accepted run's replies to every prompt in ``test_pairs``.

    Each prompt gets one sample for review, the run's ``best_of_n`` candidates, and diversity samples if the run has
    extra metrics enabled.
    """
    run_options = filter_accepted_runs(runs).select(
        "run_id", *inference.MODEL_COLUMNS, "best_of_n", "extra_metrics"
    )
    prompts = cross_join_runs(test_pairs.select("pair_id", "prompt"), run_options)
    logs = Tables(runs.sparkSession, out_dir)
    counts_by_kind = {
        "sample": lit(1),
        "best_of_n": col("best_of_n"),
        "diversity": when(col("extra_metrics"), diversity_samples),
    }
    reply_dfs = (
        inference.drawn_replies(prompts, *spec, load_chat, batch_size=batch_size)
        for spec in counts_by_kind.items()
    )
    replies = reduce(DataFrame.union, reply_dfs).withColumn(
        "created_at", current_timestamp()
    )
    return save_table(
        logs.as_declared("generations", replies), logs.path("generations")
    )


def _score_pairs(runs: DataFrame, test_pairs: DataFrame, models: Models) -> DataFrame:
    chosen_start = append_reply(
        col("prompt"), continuation_prefix(col("chosen"), col("prompt"))
    )
    subjects = explode_columns(
        subject=_SUBJECTS, conversation=list(map(col, _SUBJECTS))
    )
    conversations = (
        with_first_turns(test_pairs)
        .withColumn("chosen_start", chosen_start)
        .select("pair_id", subjects)
        .dropna()
    )
    to_score = cross_join_runs(
        conversations, saved_models.deduplicate_runs_by_model(runs, "reward_model")
    ).drop("run_id")
    scores = inference.judged(
        to_score, ["reward_model", "pair_id"], models.load_judge, models.batch_size
    )
    run_scores = cross_join_runs(
        scores, runs.selectExpr("run_id", "reward_model AS judge")
    ).filter("judge = reward_model")
    return run_scores.withColumn(
        "score_id", inference.make_row_id(*RUN_PAIR_KEY, "subject")
    )


def _predict_tone(texts: DataFrame, informality_scorer: Scorer) -> DataFrame:
    probability = col("score")
    return informality_scorer.score(
        texts.select("gen_id", col("reply").alias("text"))
    ).select(
        "gen_id",
        when(probability > 0.5, "informal").otherwise("formal").alias("tone_label"),
        greatest(probability, 1 - probability).alias("score"),
    )


def score_with_models(
    runs: DataFrame,
    test_pairs: DataFrame,
    generations: DataFrame,
    models: Models,
    out_dir: str,
) -> Tables:
    """Write the five score logs for the accepted runs, covering ``test_pairs`` and the runs' generations.

    Reward scores are computed only for runs that specify a reward model. Each human conversation is scored once per
    reward model, and the score is shared by all runs that use that model.
    """
    spark, runs = runs.sparkSession, filter_accepted_runs(runs)
    reward_runs = runs.filter(uses_reward_model()).select("run_id", "reward_model")
    texts = get_diversity_texts(generations.join(runs, "run_id", "semi"))
    candidates = generations.filter(col("kind").isin("sample", "best_of_n")).join(
        reward_runs, "run_id"
    )

    def compute_logprobs() -> DataFrame:
        pairs = cross_join_runs(
            test_pairs, runs.select("run_id", *inference.MODEL_COLUMNS)
        )
        return inference.compute_side_logprobs(
            pairs, models.load_chat, models.batch_size
        )

    def score_generations() -> DataFrame:
        replies = candidates.dropDuplicates(["gen_id"])
        conversations = salted_join(
            replies, test_pairs.select("pair_id", "prompt"), ["pair_id"], ["gen_id"]
        ).select(
            "gen_id",
            "reward_model",
            append_reply(col("prompt"), col("reply")).alias("conversation"),
        )
        return inference.judged(
            conversations, ["gen_id"], models.load_judge, models.batch_size
        )

    def compute_features() -> DataFrame:
        human_replies = extract_last_replies(test_pairs).filter(col("reply") != "")
        replies = texts.unionByName(human_replies, allowMissingColumns=True)
        return inference.embed_replies(replies, models.load_chat, models.batch_size)

    logs = Tables(spark, out_dir)

    def write_log(name: str, compute: Callable[[], DataFrame]) -> None:
        timestamped = compute().withColumn("scored_at", current_timestamp())
        save_table(logs.as_declared(name, timestamped), logs.path(name))

    jobs = {
        "eval_logprobs": compute_logprobs,
        "pair_scores": lambda: _score_pairs(reward_runs, test_pairs, models),
        "generation_scores": score_generations,
        "tone_predictions": lambda: _predict_tone(texts, models.informality),
        "text_features": compute_features,
    }
    run_together(spark, *(partial(write_log, *job) for job in jobs.items()))
    return logs
