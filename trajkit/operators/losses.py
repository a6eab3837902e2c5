"""Preference losses and training curves, recomputed from the token log-probabilities logged by a trainer.

The losses are DPO (Rafailov et al., 2023), its hinge form (Zhao et al., 2023) and IPO (Azar et al., 2023).
``rpo_alpha`` weights an added supervised loss on the chosen side (Pang et al., 2024), and ``ld_alpha`` down-weights
the tokens beyond the length of the shorter side (Liu et al., 2024).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    when,
)

from trajkit.functions.logprobs import log_ratio, pair_loss
from trajkit.functions.numeric import exceeds, is_finite, or_zero, fraction_where
from trajkit.operators.logs import when_side, explode_tokens
from trajkit.operators.ranking import with_previous
from trajkit.operators.skew import join_settings
from trajkit.sources.schemas import SIDES
from trajkit.sources.scratch import materialize

# A margin must exceed this to count as a win, so that floating-point error cannot break a tie.
TIE_TOLERANCE = 1e-9

HYPERPARAMETER_GRID = {
    "loss_type": ("sigmoid", "hinge", "ipo"),
    "beta": (0.05, 0.1, 0.3),
    "rpo_alpha": (0.0, 0.1, 1.0),
    "ld_alpha": (0.2, 1.0),
}


def sum_entry_logprobs(trainer_logprobs: DataFrame) -> DataFrame:
    """Deduplicate valid entries and reduce their token lists to the sums needed to compute any configured loss.

    A side's ``head`` is its log-ratio summed up to the length of the shorter side, and its ``tail`` is the sum over
    the remaining tokens. An entry is valid if both token lists are non-empty and all their values are finite.
    """
    lengths = {f"{side}_length": size(f"{side}_tokens") for side in SIDES}
    non_empty = trainer_logprobs.withColumns(lengths).filter(
        (col("chosen_length") > 0) & (col("rejected_length") > 0)
    )
    token_log_ratio = log_ratio(col("token"))
    in_head = col("place") < least(*lengths)
    sums = [F.sum(when_side("chosen", col("token.policy_lp"))).alias("chosen_logprob")]
    for side in SIDES:
        for part, in_part in (("head", in_head), ("tail", ~in_head)):
            sums.append(
                or_zero(F.sum(when_side(side, when(in_part, token_log_ratio)))).alias(
                    f"{side}_{part}"
                )
            )
    return (
        explode_tokens(non_empty)
        .groupBy("row", "entry_id", "config_id", "step", "phase", *lengths)
        .agg(count_if(is_finite(token_log_ratio)).alias("finite"), *sums)
        .filter(col("finite") == col("chosen_length") + col("rejected_length"))
        .drop("row", "finite")
        .dropDuplicates(["entry_id"])
    )


def with_losses(entries: DataFrame) -> DataFrame:
    """Add rewards, ``margin``, ``pair_loss`` and ``loss`` to ``sum_entry_logprobs`` rows that include loss settings."""
    beta = col("beta")
    tail_weight = coalesce("ld_alpha", lit(1.0))
    chosen, rejected = (
        col(f"{side}_head") + tail_weight * col(f"{side}_tail") for side in SIDES
    )
    margin = beta * chosen - beta * rejected
    per_token_gap = chosen / col("chosen_length") - rejected / col("rejected_length")
    preference_loss = pair_loss(col("loss_type"), beta, margin, per_token_gap)
    sft_loss = -col("chosen_logprob") / col("chosen_length")
    return entries.withColumns(
        {
            "chosen_reward": beta * chosen,
            "rejected_reward": beta * rejected,
            "margin": margin,
            "pair_loss": preference_loss,
            "loss": preference_loss + or_zero("rpo_alpha") * sft_loss,
        }
    )


def compute_configured_losses(
    trainer_logprobs: DataFrame, configs: DataFrame, phase: str | None = None
) -> DataFrame:
    """Compute each valid entry's rewards and loss under its own configuration, optionally filtered to one ``phase``."""
    entries = (
        trainer_logprobs.filter(col("phase") == phase) if phase else trainer_logprobs
    )
    settings = configs.select("config_id", "logging_steps", *HYPERPARAMETER_GRID)
    return with_losses(
        join_settings(sum_entry_logprobs(entries), settings, "config_id", "entry_id")
    )


def reward_accuracy(margin: Column) -> Column:
    """Return an aggregate expression for the fraction of pairs whose margin favours the chosen side."""
    return fraction_where(exceeds(margin, TIE_TOLERANCE)).alias("reward_accuracy")


def training_curves(losses: DataFrame) -> DataFrame:
    """Compute mean loss, rewards and accuracy for the train phase, with one point per ``logging_steps`` steps."""
    step = col("step").cast("long")
    log_step = step + pmod(-step, greatest("logging_steps", lit(1)))
    means = (
        avg(name).alias(f"mean_{name}")
        for name in ("loss", "chosen_reward", "rejected_reward", "margin")
    )
    return (
        losses.filter(col("phase") == "train")
        .groupBy("config_id", log_step.alias("log_step"))
        .agg(count("*").alias("entries"), *means, reward_accuracy(col("margin")))
    )


def periodic_evaluations(losses: DataFrame) -> DataFrame:
    """Compute the held-out loss and its change at each evaluation step. ``is_best`` flags the earliest minimum."""
    step_metrics = materialize(
        losses.filter((col("phase") == "eval") & col("loss").isNotNull())
        .groupBy("config_id", "step")
        .agg(
            count("*").alias("entries"),
            avg("loss").alias("eval_loss"),
            reward_accuracy(col("margin")),
        )
    )
    best_steps = step_metrics.groupBy("config_id").agg(
        F.min(struct("eval_loss", "step")).step.alias("best_step")
    )
    return (
        with_previous(step_metrics, ["config_id"], "step", "eval_loss")
        .join(best_steps, "config_id")
        .select(
            *step_metrics.columns,
            (col("eval_loss") - col("previous.eval_loss")).alias("loss_change"),
            (col("step") == col("best_step")).alias("is_best"),
        )
    )


def sweep_loss_grid(
    trainer_logprobs: DataFrame, grid: Mapping[str, Sequence] | None = None
) -> DataFrame:
    """Compute each configuration's mean loss and margin for every hyperparameter combination in the grid.

    Tokens are read once. The combinations are exploded and partially aggregated within each task, before the shuffle.
    """
    grid = {**HYPERPARAMETER_GRID, **(grid or {})}
    entries = sum_entry_logprobs(trainer_logprobs)
    for name, values in grid.items():
        entries = entries.withColumn(name, explode(lit(list(values))))
    return (
        with_losses(entries)
        .groupBy("config_id", *grid)
        .agg(
            count("*").alias("entries"),
            avg("loss").alias("mean_loss"),
            avg("margin").alias("mean_margin"),
        )
    )
