"""Parse saved evaluation reports into metrics and compare them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    map_zip_with,
    max_by,
    regexp_extract,
    struct,
    when,
)

from trajkit.functions.report_json import parse_report
from trajkit.operators.ranking import with_previous
from trajkit.operators.relational import latest
from trajkit.operators.runs import BACKBONE_KEYS, BASELINE, TUNED
from trajkit.operators.skew import salted_join
from trajkit.sources.scratch import materialize

WRITE_ORDER = ("written_at", "report_id")

BACKBONE_METRICS = (
    "implicit_reward_accuracy",
    "extra_metrics.diversity.distinct_1",
    "extra_metrics.diversity.distinct_2",
    "extra_metrics.diversity.self_bleu",
    "extra_metrics.mauve.mauve",
    "extra_metrics.training_overlap.overlap_rate",
    "extra_metrics.formality.mean_informal_prob",
)

_NUMBERED_CHECKPOINT = r"(?s)^(.*)/checkpoint-([0-9]{1,9})\z"


def validate_report_bodies(raw_reports: DataFrame) -> DataFrame:
    """Parse each ``body`` into header fields and a ``metrics`` map, setting ``reason`` if it is not a valid report.

    In addition to the reasons from ``parse_report``, 'foreign' marks a JSON object that is not from an evaluation.
    """
    parsed = raw_reports.withColumn("report", parse_report(col("body"))).select(
        *raw_reports.columns, "report.*"
    )
    has_valid_mode = col("eval_mode").isin(BASELINE, TUNED).eqNullSafe(True)
    return parsed.withColumn(
        "reason", coalesce("reason", when(~has_valid_mode, "foreign"))
    )


def parse_valid_reports(raw_reports: DataFrame) -> DataFrame:
    """Parse the saved reports and return the valid ones, dropping the raw ``body``."""
    return (
        validate_report_bodies(raw_reports)
        .filter(col("reason").isNull())
        .drop("body", "reason")
    )


def explode_metrics() -> Column:
    """Return a generator expression that explodes ``metrics`` into ``metric`` and ``metric_value`` rows."""
    return explode("metrics").alias("metric", "metric_value")


def current_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each path. It fully replaces earlier reports; metrics are not merged."""
    return latest(reports, ["report_path"], WRITE_ORDER)


def _get_latest_baselines(latest_reports: DataFrame) -> DataFrame:
    """Return the baseline report count (``reports``) and the latest baseline (``newest``) per model and profile."""
    latest_baseline = max_by(struct("report_id", "metrics"), struct(*WRITE_ORDER))
    return (
        latest_reports.filter(col("eval_mode") == BASELINE)
        .dropna(subset=list(BACKBONE_KEYS))
        .groupBy(*BACKBONE_KEYS)
        .agg(count("*").alias("reports"), latest_baseline.alias("newest"))
    )


def compute_gains_over_baseline(reports: DataFrame) -> DataFrame:
    """Compare each current tuned report with the latest baseline for its model and profile, one row per metric."""
    latest_reports = materialize(current_reports(reports))
    joined = salted_join(
        latest_reports.filter(col("eval_mode") == TUNED),
        _get_latest_baselines(latest_reports),
        BACKBONE_KEYS,
        ["report_id"],
        "left",
    )
    metric_comparisons = map_zip_with(
        "metrics",
        coalesce("newest.metrics", create_map()),
        lambda _, tuned, baseline: struct(
            tuned.alias("tuned_value"),
            baseline.alias("baseline_value"),
            (tuned - baseline).alias("gain"),
        ),
    )
    return joined.select(
        "report_id",
        col("newest.report_id").alias("baseline_report_id"),
        explode(metric_comparisons).alias("metric", "values"),
    ).select("report_id", "metric", "baseline_report_id", "values.*")


def build_backbone_table(reports: DataFrame) -> DataFrame:
    """Return the key metrics for each pretrained backbone and profile, using only its latest baseline report."""
    metric_cols = (
        col("newest.metrics")[name].alias(name.rpartition(".")[2])
        for name in BACKBONE_METRICS
    )
    return _get_latest_baselines(current_reports(reports)).select(
        *BACKBONE_KEYS, "reports", "newest.report_id", *metric_cols
    )


def compute_metric_trends(reports: DataFrame) -> DataFrame:
    """Every metric of the reports on ``<run_folder>/checkpoint-<step>``, with its change since the step before."""
    checkpoint_reports = reports.filter(
        (col("eval_mode") == TUNED) & col("checkpoint").rlike(_NUMBERED_CHECKPOINT)
    ).select(
        regexp_extract("checkpoint", _NUMBERED_CHECKPOINT, 1).alias("run_folder"),
        regexp_extract("checkpoint", _NUMBERED_CHECKPOINT, 2)
        .try_cast("int")
        .alias("step"),
        *WRITE_ORDER,
        "metrics",
    )
    latest_per_step = latest(checkpoint_reports, ["run_folder", "step"], WRITE_ORDER)
    metric_values = materialize(
        latest_per_step.select("run_folder", "step", explode_metrics())
    )
    return with_previous(
        metric_values, ["run_folder", "metric"], "step", "metric_value"
    ).select(
        *metric_values.columns,
        col("previous.step").alias("previous_step"),
        (col("metric_value") - col("previous.metric_value")).alias("value_change"),
    )
