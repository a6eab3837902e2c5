"""Persistent tables holding the latest state of a log. Merges are idempotent and accept out-of-order batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trajkit.operators.logs import (
    RUN_PAIR_KEY,
    SCORE_SUBJECTS,
    extract_entry_scores,
    newest_entries,
    pivot_score_entries,
)
from trajkit.operators.reports import (
    WRITE_ORDER,
    current_reports,
    explode_metrics,
    parse_valid_reports,
)
from trajkit.sources.keyed_table import KeyedTable


class CurrentMetrics:
    """The metrics of the latest report for each path."""

    def __init__(self, spark: SparkSession, root: str):
        schema = "report_path string, written_at timestamp, report_id bigint, metrics map<string,double>"
        self._table = KeyedTable(spark, root, schema, ["report_path"], current_reports)

    def merge(self, raw_reports: DataFrame) -> None:
        """Parse saved report bodies and upsert their metrics.

        A path's metrics are stored in one row, so a newer report inserts, updates and deletes them atomically.
        A report with no metrics acts as a tombstone, so a late-arriving older report cannot restore them.
        """
        self._table.merge(
            parse_valid_reports(raw_reports).select(
                "report_path", *WRITE_ORDER, "metrics"
            )
        )

    def read(self) -> DataFrame:
        metrics = self._table.read().select(
            "report_path", "report_id", explode_metrics()
        )
        return metrics.select("report_path", "metric", "report_id", "metric_value")


class CurrentScores:
    """The latest reward scores for each run and pair, with one column per subject."""

    def __init__(
        self, spark: SparkSession, root: str, subjects: tuple[str, ...] = SCORE_SUBJECTS
    ):
        entry_fields = ", ".join(
            f"{name} struct<scored_at:timestamp,score_id:bigint,score:double>"
            for name in subjects
        )
        self._table = KeyedTable(
            spark,
            root,
            f"run_id bigint, pair_id bigint, {entry_fields}",
            RUN_PAIR_KEY,
            newest_entries,
        )
        self._subjects = subjects

    def _entries(self, pair_scores: DataFrame) -> DataFrame:
        return pivot_score_entries(
            pair_scores.filter(col("subject").isin(*self._subjects)), self._subjects
        )

    def merge(self, pair_scores: DataFrame) -> None:
        """Upsert score log rows, ignoring subjects that this table does not track."""
        self._table.merge(self._entries(pair_scores))

    def read(self) -> DataFrame:
        return extract_entry_scores(self._table.read())
