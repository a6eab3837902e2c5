"""Queries that compute losses and curves for logged training runs, and that fit models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trajkit.models.policy import fit_policy
from trajkit.operators import losses
from trajkit.operators.split import with_split
from trajkit.operators.tone import build_tone_examples
from trajkit.plans import baselines
from trajkit.queries import inputs
from trajkit.sources.scratch import new_scratch_path
from trajkit.sources.tables import Tables


def _load_losses(
    spark: SparkSession, data_dir: str, phase: str | None = None
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return losses.compute_configured_losses(
        tables["trainer_logprobs"], tables["train_configs"], phase
    )


def _load_split_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split(inputs.pairs(spark, data_dir))


def preference_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged pair's implicit rewards and loss under its training configuration."""
    metric_columns = ("chosen_reward", "rejected_reward", "margin", "pair_loss", "loss")
    return _load_losses(spark, data_dir).select(
        "entry_id", "config_id", *metric_columns
    )


def loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss, reward and accuracy curves for each training run."""
    return losses.training_curves(_load_losses(spark, data_dir, "train"))


def checkpoint_eval_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training run's periodic evaluations, flagging the step with the lowest held-out loss."""
    return losses.periodic_evaluations(_load_losses(spark, data_dir, "eval"))


def loss_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute losses from the logged log-probabilities over a grid of 54 loss settings."""
    sweep_df = losses.sweep_loss_grid(inputs.table(spark, data_dir, "trainer_logprobs"))
    return sweep_df.withColumns(
        {
            name: col(name).cast("decimal(3,2)")
            for name in ("beta", "rpo_alpha", "ld_alpha")
        }
    )


def unigram_lm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a unigram language model on the chosen training conversations, returning one row per word."""
    return baselines.train_unigram(
        _load_split_pairs(spark, data_dir), new_scratch_path(spark, "unigram")
    )


def unigram_pair_logprobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test pairs with the unigram model, as a baseline for implicit reward accuracy."""
    return baselines.evaluate_unigram_baseline(
        _load_split_pairs(spark, data_dir), new_scratch_path(spark, "unigram")
    ).predictions


def preference_policy_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a word-level policy with IPO loss and return per-split loss and accuracy after each of ten updates."""
    return fit_policy(inputs.pairs(spark, data_dir), new_scratch_path(spark, "policy"))


def reward_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lightweight reward model on the training pairs and score both sides of every test pair."""
    return baselines.train_reward_model(
        _load_split_pairs(spark, data_dir), new_scratch_path(spark, "reward")
    ).predictions


def tone_classifier_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tone classifier on the logged labels and return its prediction for every generation."""
    tables = Tables(spark, data_dir)
    examples = build_tone_examples(tables["generations"], tables["tone_predictions"])
    predictions = baselines.train_tone_classifier(
        examples, new_scratch_path(spark, "tone")
    ).predictions
    return predictions.select("gen_id", "held_out", "is_informal", "informal_prob")
