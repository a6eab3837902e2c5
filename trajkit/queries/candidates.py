"""Queries on the reward model scores of generated replies."""

from pyspark.sql import DataFrame, SparkSession

from trajkit.models.scorers import WordScorer
from trajkit.operators import best_of_n
from trajkit.operators.logs import get_latest_scores
from trajkit.operators.scoring import rescore_candidates, rescore_samples
from trajkit.queries import inputs
from trajkit.sources.tables import Tables


def _load_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return best_of_n.join_candidate_scores(
        tables["generations"], tables["generation_scores"]
    )


def sample_reward_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sampled reply to the start of the human reply, with both rewards and their difference."""
    tables = Tables(spark, data_dir)
    scores = get_latest_scores(tables["pair_scores"])
    openings = best_of_n.extract_human_openings(inputs.pairs(spark, data_dir))
    return best_of_n.join_sample_scores(
        tables["generations"], tables["generation_scores"], scores, openings
    ).drop("prompt")


def sample_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each sampled reply and the start of the human reply with the built-in reward model."""
    tables = Tables(spark, data_dir)
    return rescore_samples(
        tables["generations"],
        inputs.pairs(spark, data_dir),
        WordScorer(tables["scorer_weights"]),
    )


def best_of_n_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best and worst candidate for each prompt, with all candidate scores and their spread."""
    return best_of_n.picks(_load_candidates(spark, data_dir), list_scores=True).drop(
        "best_score", "worst_score"
    )


def best_of_n_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the score spread between the best and worst candidates per run."""
    return best_of_n.summarise_score_spread(_load_candidates(spark, data_dir))


def best_of_n_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best reward as a function of the number of candidates."""
    return best_of_n.reward_curve(_load_candidates(spark, data_dir))


def best_of_n_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore and rerank the stored candidates with the built-in reward model."""
    tables = Tables(spark, data_dir)
    scorer = WordScorer(tables["scorer_weights"])
    return rescore_candidates(
        tables["generations"], inputs.pairs(spark, data_dir), scorer
    )


def reward_length_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias of best-of-N selection towards long replies per run."""
    return best_of_n.length_preference(_load_candidates(spark, data_dir))
