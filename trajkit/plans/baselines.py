"""Fit and save the lightweight baseline models, then evaluate the saved models on held-out data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from trajkit.functions.numeric import fraction_where
from trajkit.models.log_odds import RewardModel, ToneClassifier
from trajkit.models.unigram import fit_unigram, compute_pair_likelihoods
from trajkit.operators.accuracy import delta_metrics, full_delta
from trajkit.operators.scoring import score_pair_sides
from trajkit.operators.split import TEST, TRAIN, filter_split
from trajkit.sources.files import HadoopFileSystem
from trajkit.sources.schemas import SIDES
from trajkit.sources.tables import save_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FitResult:
    """What a job left in its output folder as ``model``, ``predictions`` and ``held_out.json``."""

    model: DataFrame
    predictions: DataFrame
    held_out: dict


def _write_held_out_metrics(metrics: DataFrame, out_dir: str) -> dict:
    held_out_metrics = metrics.first().asDict()
    HadoopFileSystem(metrics.sparkSession).write_json(
        f"{out_dir}/held_out.json", held_out_metrics
    )
    log.info("Held-out figures of %s: %s", out_dir, held_out_metrics)
    return held_out_metrics


def train_unigram(split_pairs: DataFrame, out_dir: str) -> DataFrame:
    """Fit the unigram model on the train split and return the saved model table."""
    return save_table(fit_unigram(filter_split(split_pairs, TRAIN)), f"{out_dir}/model")


def evaluate_unigram_baseline(split_pairs: DataFrame, out_dir: str) -> FitResult:
    """Train the unigram baseline and compute its implicit reward accuracy on the test split."""
    model = train_unigram(split_pairs, out_dir)
    predictions = save_table(
        compute_pair_likelihoods(filter_split(split_pairs, TEST), model),
        f"{out_dir}/predictions",
    )
    metrics = predictions.select(
        count("*").alias("num_eval"),
        fraction_where(col("prefers_chosen")).alias("accuracy"),
    )
    return FitResult(model, predictions, _write_held_out_metrics(metrics, out_dir))


def train_reward_model(split_pairs: DataFrame, out_dir: str) -> FitResult:
    """Fit a reward model on the train split and score both sides of every test pair."""
    model = save_table(
        RewardModel.fit(filter_split(split_pairs, TRAIN)).weights, f"{out_dir}/model"
    )
    score_cols = (
        F.max(when(col("side") == side, col("score"))).alias(f"{side}_score")
        for side in SIDES
    )
    scores = (
        score_pair_sides(filter_split(split_pairs, TEST), RewardModel(model))
        .groupBy("pair_id")
        .agg(*score_cols)
    )
    predictions = save_table(scores, f"{out_dir}/predictions")
    return FitResult(
        model,
        predictions,
        _write_held_out_metrics(
            predictions.select(*delta_metrics(full_delta())), out_dir
        ),
    )


def train_tone_classifier(examples: DataFrame, out_dir: str) -> FitResult:
    """Fit a tone classifier on the ``build_tone_examples`` rows that are not held out, then score all rows."""
    model = save_table(
        ToneClassifier.fit(examples.filter(~col("held_out"))).weights,
        f"{out_dir}/model",
    )
    predictions = save_table(
        ToneClassifier(model).predict(examples), f"{out_dir}/predictions"
    )
    labelled = predictions.filter(col("held_out") & col("is_informal").isNotNull())
    matches_label = (col("informal_prob") > 0.5) == col("is_informal")
    metrics = labelled.select(
        count("*").alias("num_eval"), fraction_where(matches_label).alias("agreement")
    )
    return FitResult(model, predictions, _write_held_out_metrics(metrics, out_dir))
