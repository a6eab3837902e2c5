"""Preference accuracy queries based on logged scores and pluggable reward models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trajkit.models.scorers import WordScorer
from trajkit.operators import accuracy
from trajkit.operators.logs import (
    RUN_PAIR_KEY,
    get_latest_likelihoods,
    get_latest_scores,
    get_likelihood_scores,
)
from trajkit.operators.relational import explode_columns
from trajkit.operators.runs import match_baseline_runs
from trajkit.operators.scoring import score_pair_sides
from trajkit.operators.split import TEST, filter_split, with_split
from trajkit.parallel import run_together
from trajkit.plans.configured import evaluate_configured
from trajkit.plans.evaluation import METRICS, evaluate, select_held_out_pairs
from trajkit.plans.extra_metrics import run_extra_metrics
from trajkit.plans.reporting import export_reports, read_report_summaries
from trajkit.plans.scoring import backfill_scores, score_and_measure
from trajkit.queries import inputs
from trajkit.sources.schemas import SIDES
from trajkit.sources.scratch import new_scratch_path
from trajkit.sources.tables import Tables


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_scores(inputs.table(spark, data_dir, "pair_scores"))


def _load_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_likelihood_scores(inputs.table(spark, data_dir, "eval_logprobs"))


def _load_scorer(spark: SparkSession, data_dir: str) -> WordScorer:
    return WordScorer(inputs.table(spark, data_dir, "scorer_weights"))


def _load_test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_split(with_split(inputs.pairs(spark, data_dir)), TEST)


def evaluate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each requested run's options and evaluate it on the test split."""
    evaluation = evaluate(
        Tables(spark, data_dir), select_held_out_pairs(inputs.pairs(spark, data_dir))
    )
    return evaluation.save(new_scratch_path(spark, "evaluation")).runs.select(
        "run_id", "status", *METRICS
    )


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each valid run's evaluation as a JSON report at its default path, then read back one row per file."""
    out_dir = new_scratch_path(spark, "reports")
    export_reports(
        evaluate(
            Tables(spark, data_dir),
            select_held_out_pairs(inputs.pairs(spark, data_dir)),
        ),
        out_dir,
    )
    return read_report_summaries(spark, out_dir)


def full_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export reports with diversity, naturalness, memorisation and tone metrics for the runs that request them."""
    tables = Tables(spark, data_dir)
    pairs = inputs.pairs(spark, data_dir)
    out_dir = new_scratch_path(spark, "evaluation")
    evaluation, extra_metrics = run_together(
        spark,
        lambda: evaluate(tables, select_held_out_pairs(pairs)),
        lambda: run_extra_metrics(tables, pairs, f"{out_dir}/extra_metrics"),
    )
    export_reports(evaluation, f"{out_dir}/reports", extra_metrics=extra_metrics)
    summaries = read_report_summaries(
        spark, f"{out_dir}/reports", with_extra_metrics=True
    )
    return summaries.drop("model_override", "profile", "checkpoint_path")


def configured_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each valid run on the test split of every runnable training configuration."""
    configured_data = inputs.load_configured_data(spark, data_dir)
    out_dir = new_scratch_path(spark, "configured-evaluation")
    run_metrics = evaluate_configured(Tables(spark, data_dir), configured_data, out_dir)
    return run_metrics.select(
        "config_id", "run_id", "test_pairs", "implicit_num_eval", *METRICS
    )


def conversation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score both sides of every filtered pair with the word-weight reward model."""
    return score_pair_sides(
        inputs.pairs(spark, data_dir), _load_scorer(spark, data_dir)
    )


def score_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word-weight reward model's full-trajectory and first-reply accuracy on the test pairs."""
    return score_and_measure(
        _load_test_pairs(spark, data_dir),
        _load_scorer(spark, data_dir),
        new_scratch_path(spark, "scoring"),
    )


def scoring_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all test pair scores that the runs require, reusing logged scores where possible and backfilling the rest."""
    table_dir = new_scratch_path(spark, "completed-scores")
    return backfill_scores(
        Tables(spark, data_dir),
        _load_test_pairs(spark, data_dir),
        _load_scorer(spark, data_dir),
        table_dir,
    )


def sequence_mean_logprob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean token log-probability of each logged conversation, excluding padding."""
    likelihoods = get_latest_likelihoods(inputs.table(spark, data_dir, "eval_logprobs"))
    by_side = likelihoods.select(
        *RUN_PAIR_KEY,
        explode_columns(side=SIDES, summary=[col(side) for side in SIDES]),
    )
    return by_side.select(*RUN_PAIR_KEY, "side", "summary.*")


def implicit_reward_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each run's model gives the chosen conversation a higher likelihood than the rejected one."""
    return accuracy.implicit_accuracy(_load_likelihoods(spark, data_dir))


def reward_accuracy_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each run's reward model agrees with the human preference on full trajectories."""
    return accuracy.full_accuracy(_scores(spark, data_dir))


def reward_accuracy_first_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reward model accuracy on first replies only, with counts of skipped and unscored pairs."""
    return accuracy.first_turn_accuracy(
        _scores(spark, data_dir), accuracy.reply_flags(inputs.pairs(spark, data_dir))
    )


def accuracy_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down reward model accuracy by source, human preference margin and conversation depth."""
    return accuracy.sliced_accuracy(
        _scores(spark, data_dir), inputs.pairs(spark, data_dir)
    )


def accuracy_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each run's reward accuracy."""
    return accuracy.bootstrap_accuracy_interval(_scores(spark, data_dir))


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate likelihood-based preferences against reward model preferences."""
    return accuracy.preference_crosstab(
        _load_likelihoods(spark, data_dir), _scores(spark, data_dir)
    )


def paired_run_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fine-tuned run's improvements and regressions on the pairs it shares with its baseline."""
    baseline_matches = match_baseline_runs(inputs.table(spark, data_dir, "eval_runs"))
    return accuracy.compare_to_baseline(
        _load_likelihoods(spark, data_dir), baseline_matches
    )
