"""Queries that ingest and compare saved evaluation reports."""

from pyspark.sql import DataFrame, SparkSession

from trajkit.operators.reports import (
    build_backbone_table,
    compute_metric_trends,
    parse_valid_reports,
)
from trajkit.plans.reporting import compare_with_baselines, ingest_reports
from trajkit.queries import inputs
from trajkit.sources.scratch import new_scratch_path


def _load_saved_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "eval_reports")


def report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the numeric fields of all saved reports into a long-format metrics table."""
    return ingest_reports(
        _load_saved_reports(spark, data_dir),
        new_scratch_path(spark, "ingested-reports"),
    )


def tuning_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fine-tuned checkpoint with its baseline on every metric."""
    return compare_with_baselines(
        _load_saved_reports(spark, data_dir), new_scratch_path(spark, "gains")
    )


def backbone_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pretrained backbones using their latest baseline reports."""
    return build_backbone_table(
        parse_valid_reports(_load_saved_reports(spark, data_dir))
    )


def checkpoint_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track every reported metric across the numbered checkpoints of each training run."""
    return compute_metric_trends(
        parse_valid_reports(_load_saved_reports(spark, data_dir))
    )
