"""Export evaluations as JSON reports and ingest saved reports into tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    from_json,
    inline,
    lit,
    named_struct,
    sort_array,
    struct,
    when,
)

from trajkit.functions.json_text import json_object, json_value
from trajkit.operators.best_of_n import count_scores, collect_score_lists
from trajkit.operators.logs import RUN_PAIR_KEY
from trajkit.operators.reports import (
    validate_report_bodies,
    explode_metrics,
    compute_gains_over_baseline,
    parse_valid_reports,
)
from trajkit.operators.runs import (
    OK,
    default_report_path,
    get_latest_run_per_path,
    uses_best_of_n,
    uses_reward_model,
)
from trajkit.operators.skew import broadcast_or_salted_join
from trajkit.parallel import run_together
from trajkit.plans.evaluation import Evaluation
from trajkit.plans.extra_metrics import SECTION_SCHEMAS, results_as_json
from trajkit.sources.reports import read_report_tree, normalize_path, write_report_tree
from trajkit.sources.scratch import cached, materialize
from trajkit.sources.tables import save_table

DEFAULT_NUM_SAMPLES = 10

_HEADLINE_SCHEMA = (
    "eval_mode string, model_name string, model_override string, profile string, checkpoint string, "
    "implicit_reward_accuracy double, rm_first_turn_accuracy struct<accuracy:double>, "
    "rm_full_trajectory_accuracy struct<accuracy:double>, best_of_n struct<mean_spread:double>"
)


def _json_section(**fields: Column | str) -> Column:
    """Build the struct for a JSON object from columns or column names, preserving key order."""
    return named_struct(
        *(arg for name, value in fields.items() for arg in (lit(name), value))
    )


def _take_first_per_run(
    df: DataFrame, order: Sequence[Column | str], limit: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("run_id").orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def _collect_entries_per_run(
    ranked_df: DataFrame, entry: Column, output_col: str
) -> DataFrame:
    sorted_entries = sort_array(collect_list(struct("place", entry.alias("entry"))))
    return ranked_df.groupBy("run_id").agg(sorted_entries.entry.alias(output_col))


def _collect_report_samples(evaluation: Evaluation, limit: int) -> DataFrame:
    sample = struct(
        "prompt",
        "generated",
        "chosen_start",
        "rm_score_generated",
        "rm_score_chosen",
        "rm_score_delta",
    )
    return _collect_entries_per_run(
        _take_first_per_run(evaluation.samples, ["gen_id"], limit), sample, "samples"
    )


def _collect_best_of_n_picks(evaluation: Evaluation, limit: int) -> DataFrame:
    """Collect each run's first ``limit`` picks. Full score lists are built only for those prompts."""
    first_picks = materialize(_take_first_per_run(evaluation.picks, ["pair_id"], limit))
    scores = broadcast_or_salted_join(
        evaluation.candidates,
        first_picks.select(*RUN_PAIR_KEY),
        RUN_PAIR_KEY,
        ["gen_id"],
        "semi",
        lit(48),
    )
    score_lists = collect_score_lists(count_scores(scores))
    best_and_worst = {
        label: _json_section(text=f"{label}_reply", rm_score=f"{label}_score")
        for label in ("best", "worst")
    }
    pick = _json_section(
        prompt="prompt",
        **best_and_worst,
        all_scores="all_scores",
        score_spread="score_spread",
    )
    return _collect_entries_per_run(
        first_picks.join(score_lists, list(RUN_PAIR_KEY)), pick, "picks"
    )


def _reward_section(scope: str) -> Column:
    return _json_section(
        accuracy=f"{scope}_accuracy",
        mean_score_delta=f"{scope}_mean_delta",
        num_eval=f"{scope}_num_eval",
    )


def _report_body() -> Column:
    best_of_n = _json_section(
        n="best_of_n", mean_spread="mean_spread", samples=coalesce("picks", array())
    )
    return json_object(
        **{
            name: json_value(name)
            for name in ("eval_mode", "model_name", "model_override", "profile")
        },
        checkpoint=json_value("checkpoint_path"),
        implicit_reward_accuracy=json_value("implicit_accuracy"),
        samples=json_value(coalesce("samples", array())),
        rm_first_turn_accuracy=when(
            uses_reward_model(), json_value(_reward_section("first"))
        ),
        rm_full_trajectory_accuracy=when(
            uses_reward_model(), json_value(_reward_section("full"))
        ),
        best_of_n=when(uses_best_of_n(), json_value(best_of_n)),
        extra_metrics=col("extra"),
    )


def export_reports(
    evaluation: Evaluation,
    out_dir: str,
    paths: Mapping[int, str] | None = None,
    num_samples: int = DEFAULT_NUM_SAMPLES,
    extra_metrics: DataFrame | None = None,
) -> None:
    """Write one nested JSON report per accepted run under ``out_dir``.

    ``paths`` overrides the default report path by run id. If runs share a path, only the latest started is written.
    If given, ``extra_metrics`` (the output of ``run_extra_metrics``) is added as a section of each matching report.
    """
    path_overrides = (
        when(col("run_id") == run_id, path) for run_id, path in (paths or {}).items()
    )
    runs = evaluation.runs.filter(col("status") == OK)
    reports = (
        get_latest_run_per_path(
            runs.withColumn(
                "report_path",
                normalize_path(coalesce(*path_overrides, default_report_path())),
            )
        )
        .join(_collect_report_samples(evaluation, num_samples), "run_id", "left")
        .join(_collect_best_of_n_picks(evaluation, num_samples), "run_id", "left")
    )
    if extra_metrics is None:
        reports = reports.withColumn("extra", lit(None).cast("string"))
    else:
        reports = reports.join(
            extra_metrics.select("run_id", results_as_json().alias("extra")),
            "run_id",
            "left",
        )
    write_report_tree(
        reports.select("report_path", _report_body().alias("body")), out_dir
    )


def read_report_summaries(
    spark: SparkSession, root: str, with_extra_metrics: bool = False
) -> DataFrame:
    """Return one row per report under ``root`` with its run metadata and headline metrics (null if missing)."""
    section_fields = ", ".join(
        f"{name}: struct<{fields}>" for name, fields in SECTION_SCHEMAS.items()
    )
    body = from_json(
        "body", f"{_HEADLINE_SCHEMA}, extra_metrics struct<{section_fields}>"
    )
    reports = read_report_tree(spark, root).select("report_path", inline(array(body)))
    return reports.select(
        "report_path",
        "eval_mode",
        "model_name",
        "model_override",
        "profile",
        col("checkpoint").alias("checkpoint_path"),
        col("implicit_reward_accuracy").alias("implicit_accuracy"),
        col("rm_first_turn_accuracy.accuracy").alias("first_accuracy"),
        col("rm_full_trajectory_accuracy.accuracy").alias("full_accuracy"),
        "best_of_n.mean_spread",
        *(f"extra_metrics.{name}.*" for name in SECTION_SCHEMAS if with_extra_metrics),
    )


def ingest_reports(raw_reports: DataFrame, out_dir: str) -> DataFrame:
    """Write and return the long-format ``metrics`` table; invalid reports are quarantined in ``set_aside`` with a reason."""
    is_valid = col("reason").isNull()
    metadata_cols = ("report_id", "report_path", "eval_mode", "model_name", "profile")
    validated = (
        validate_report_bodies(raw_reports)
        .withColumn("body", when(~is_valid, col("body")))
        .dropDuplicates(["report_id"])
    )
    with cached(validated):
        metrics, _ = run_together(
            raw_reports.sparkSession,
            lambda: save_table(
                validated.filter(is_valid).select(*metadata_cols, explode_metrics()),
                f"{out_dir}/metrics",
            ),
            lambda: save_table(
                validated.filter(~is_valid).select(*raw_reports.columns, "reason"),
                f"{out_dir}/set_aside",
            ),
        )
    return metrics


def compare_with_baselines(raw_reports: DataFrame, out_dir: str) -> DataFrame:
    """Write and return the ``gains`` table: each fine-tuned report's metrics minus those of its baseline."""
    return save_table(
        compute_gains_over_baseline(parse_valid_reports(raw_reports)),
        f"{out_dir}/gains",
    )
