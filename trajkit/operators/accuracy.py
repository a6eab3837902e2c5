"""Pairwise accuracy: how often a scorer ranks the chosen side above the rejected one. Ties and NaN count as incorrect."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    isnan,
    least,
    lit,
    log,
    sequence,
    size,
    sqrt,
    try_divide,
    when,
)

from trajkit.functions.numeric import exceeds, is_finite, or_zero, ratio, fraction_where
from trajkit.operators.conversations import has_first_replies
from trajkit.operators.logs import RUN_PAIR_KEY
from trajkit.operators.relational import explode_columns
from trajkit.operators.skew import join_settings

# Inclusive upper bounds of the 'low' and 'middle' human preference margin buckets, in votes.
LOW_MARGIN = 2
MIDDLE_MARGIN = 10

# Binomial probability mass beyond this many standard deviations is negligible in double precision.
_TAIL_STDDEVS = 9


def full_delta() -> Column:
    """Return the chosen reward minus the rejected reward for the full trajectories."""
    return col("chosen_score") - col("rejected_score")


def first_turn_delta() -> Column:
    """Return the chosen reward minus the rejected reward for the prompt plus each side's first reply."""
    return col("chosen_first_score") - col("rejected_first_score")


def prefers_chosen() -> Column:
    """Return whether the chosen side has a strictly higher likelihood; false if either likelihood is missing."""
    return exceeds(col("chosen_logprob"), col("rejected_logprob")).eqNullSafe(True)


def delta_metrics(delta: Column) -> list[Column]:
    """Return aggregates over non-null deltas: ``num_eval``, ``accuracy`` and the mean of the finite deltas."""
    return [
        count(delta).alias("num_eval"),
        ratio(count_if(exceeds(delta, 0)), count(delta)).alias("accuracy"),
        or_zero(avg(when(is_finite(delta), delta))).alias("mean_score_delta"),
    ]


def _accuracy_aggregates(is_correct: Column) -> list[Column]:
    return [
        count("*").alias("num_eval"),
        count_if(is_correct).alias("correct"),
        fraction_where(is_correct).alias("accuracy"),
    ]


def implicit_accuracy(likelihoods_df: DataFrame) -> DataFrame:
    """Compute how often each run's own model assigns a higher likelihood to the chosen conversation."""
    return likelihoods_df.groupBy("run_id").agg(*_accuracy_aggregates(prefers_chosen()))


def full_accuracy(scores_df: DataFrame) -> DataFrame:
    """Compute per-run agreement between the reward model and the human preference on full trajectories."""
    return scores_df.groupBy("run_id").agg(*delta_metrics(full_delta()))


def reply_flags(pairs_df: DataFrame) -> DataFrame:
    """Return each ``pair_id`` with a ``has_replies`` flag that is true if both sides have a first reply."""
    return pairs_df.select("pair_id", has_first_replies().alias("has_replies"))


def first_turn_accuracy(scores_df: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Compute per-run first-reply accuracy over the pairs from ``reply_flags``, with skipped and unscored counts."""
    has_replies = col("has_replies")
    return (
        scores_df.join(flags_df, "pair_id")
        .groupBy("run_id")
        .agg(
            count_if(~has_replies).alias("skipped"),
            count_if(has_replies & first_turn_delta().isNull()).alias("unscored"),
            *delta_metrics(when(has_replies, first_turn_delta())),
        )
    )


def running_accuracy(scores_df: DataFrame) -> DataFrame:
    """Compute each run's accuracy so far and the number of pairs still ``waiting`` for a score."""
    num_scored = count(full_delta())
    num_correct = count_if(exceeds(full_delta(), 0))
    return scores_df.groupBy("run_id").agg(
        num_scored.alias("num_eval"),
        (count("*") - num_scored).alias("waiting"),
        num_correct.alias("correct"),
        ratio(num_correct, num_scored).alias("accuracy"),
    )


def sliced_accuracy(scores_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Compute per-run full-trajectory accuracy, sliced by source, human preference margin and conversation depth."""
    vote_margin = col("score_delta")
    extra_turns = greatest(size("chosen"), size("rejected")) - size("prompt")
    slices = {
        "source": col("source"),
        "margin": when(vote_margin <= LOW_MARGIN, "low")
        .when(vote_margin <= MIDDLE_MARGIN, "middle")
        .otherwise("high"),
        "depth": when(extra_turns <= 1, "single").otherwise("multi"),
    }
    results_df = scores_df.filter(full_delta().isNotNull()).select(
        *RUN_PAIR_KEY, exceeds(full_delta(), 0).alias("is_right")
    )
    return (
        results_df.join(
            pairs_df.withColumns(slices).select("pair_id", *slices), "pair_id"
        )
        .select(
            "run_id",
            "is_right",
            explode_columns(
                dimension=list(slices), slice_name=[col(name) for name in slices]
            ),
        )
        .groupBy("run_id", "dimension", "slice_name")
        .agg(*_accuracy_aggregates(col("is_right")))
    )


def _preferred_side(chosen_col: str, rejected_col: str) -> Column:
    chosen = col(chosen_col)
    rejected = col(rejected_col)
    return (
        when(
            chosen.isNull() | rejected.isNull() | isnan(chosen) | isnan(rejected),
            "none",
        )
        .when(chosen == rejected, "tie")
        .when(chosen > rejected, "chosen")
        .otherwise("rejected")
    )


def preference_crosstab(likelihoods_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Cross-tabulate, per run, the sides preferred by likelihood, full-trajectory reward and first-turn reward."""
    counts_df = (
        likelihoods_df.join(scores_df, list(RUN_PAIR_KEY), "full")
        .groupBy(
            "run_id",
            _preferred_side("chosen_logprob", "rejected_logprob").alias(
                "implicit_verdict"
            ),
            _preferred_side("chosen_score", "rejected_score").alias("full_verdict"),
            _preferred_side("chosen_first_score", "rejected_first_score").alias(
                "first_verdict"
            ),
        )
        .agg(count("*").alias("pairs"))
    )
    return counts_df.withColumn(
        "share", col("pairs") / F.sum("pairs").over(Window.partitionBy("run_id"))
    )


def compare_to_baseline(
    likelihoods_df: DataFrame, run_baselines_df: DataFrame
) -> DataFrame:
    """Count the pairs that tuning fixed and broke for each ``(run_id, baseline_run_id)``, over their shared pairs."""
    results_df = likelihoods_df.select(
        *RUN_PAIR_KEY, prefers_chosen().alias("is_right")
    )
    baseline_df = results_df.toDF("baseline_run_id", "pair_id", "was_right")
    is_correct = col("is_right")
    was_correct = col("was_right")
    changes_df = (
        join_settings(results_df, run_baselines_df, "run_id", "pair_id")
        .join(baseline_df, ["baseline_run_id", "pair_id"])
        .groupBy("run_id")
        .agg(
            count("*").alias("shared_pairs"),
            count_if(is_correct & ~was_correct).alias("pairs_fixed"),
            count_if(was_correct & ~is_correct).alias("pairs_broken"),
        )
    )
    gain = try_divide(col("pairs_fixed") - col("pairs_broken"), "shared_pairs")
    return (
        run_baselines_df.join(changes_df, "run_id", "left")
        .fillna(0)
        .withColumn("gain", gain)
    )


def bootstrap_accuracy_interval(
    scores_df: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Compute a percentile bootstrap confidence interval for each run's full-trajectory accuracy.

    Resampling n binary outcomes with replacement gives a binomial count, so the quantiles come directly from that
    distribution instead of a simulation. This needs about 9 * sqrt(n) rows per run and no random numbers.
    """
    n = col("num_eval")
    num_correct = col("correct")
    hits = col("hits")
    counts_df = (
        scores_df.filter(full_delta().isNotNull())
        .groupBy("run_id")
        .agg(*_accuracy_aggregates(exceeds(full_delta(), 0)))
    )
    stddev = sqrt(num_correct * (1 - col("accuracy")))
    half_width = when(stddev > 0, ceil(_TAIL_STDDEVS * (stddev + 1))).otherwise(0)
    outcomes_df = counts_df.withColumn(
        "hits",
        explode(
            sequence(
                greatest(num_correct - half_width, lit(0)),
                least(num_correct + half_width, n),
            )
        ),
    )

    run_window = Window.partitionBy("run_id")
    cumulative_window = run_window.orderBy("hits")
    log_pmf_ratio = when(
        (hits > 0) & (num_correct < n),
        log((n - hits + 1) / hits * (num_correct / (n - num_correct))),
    ).otherwise(0.0)
    cdf_df = (
        outcomes_df.withColumn("log_mass", F.sum(log_pmf_ratio).over(cumulative_window))
        .withColumn("mass", exp(col("log_mass") - F.max("log_mass").over(run_window)))
        .withColumn(
            "below",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(run_window),
        )
    )
    tail_prob = (1 - confidence) / 2
    return cdf_df.groupBy("run_id", "num_eval", "accuracy").agg(
        F.min(when(col("below") >= tail_prob, hits / n)).alias("ci_low"),
        F.min(when(col("below") >= 1 - tail_prob, hits / n)).alias("ci_high"),
    )
