"""Validate and resolve evaluation run options. False, null and the empty string all mean 'not set'."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    from_json,
    inline,
    lit,
    regexp_extract,
    struct,
    to_json,
    translate,
    when,
)
from pyspark.sql.types import ArrayType

from trajkit.functions.text import null_to_empty
from trajkit.operators.relational import collect_in_pages, latest

OK = "ok"
BASELINE = "baseline"
TUNED = "dpo"
BACKBONE_KEYS = ("model_name", "profile")
REPORT_NAME = "eval_results.json"

_START_ORDER = ("started_at", "run_id")
_RUNS_PER_PAGE = 1000


def _is_set(option: str) -> Column:
    return null_to_empty(option) != ""


def uses_reward_model() -> Column:
    return _is_set("reward_model")


def uses_best_of_n() -> Column:
    return col("best_of_n") > 0


def validate_runs(runs: DataFrame) -> DataFrame:
    """Add ``eval_mode`` and ``status``, which is 'ok' or the reason the run is rejected.

    'bad_best_of_n' means best-of-N was requested without a reward model to rank candidates. 'bad_mode' means the
    run sets both or neither of a baseline and a checkpoint; its ``eval_mode`` is null.
    """
    has_valid_mode = col("baseline") != _is_set("checkpoint_path")
    status = (
        when(uses_best_of_n() & ~uses_reward_model(), "bad_best_of_n")
        .when(~has_valid_mode, "bad_mode")
        .otherwise(OK)
    )
    mode = when(has_valid_mode, when(col("baseline"), BASELINE).otherwise(TUNED))
    return runs.withColumns({"status": status, "eval_mode": mode})


def filter_accepted_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that pass validation."""
    return validate_runs(runs).filter(col("status") == OK)


def cross_join_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Cross join ``df`` with ``runs``, so that every run processes the same pairs.

    Run options are embedded in the query plan as literals, in bounded pages, to avoid shuffling ``df``.
    """
    runs_json = runs.select("run_id", to_json(struct("*")).alias("options"))
    pages = [
        [run.options for run in page]
        for page in collect_in_pages(runs_json, "run_id", _RUNS_PER_PAGE)
    ]
    option_arrays = (
        from_json(lit(f"[{','.join(page)}]"), ArrayType(runs.schema))
        for page in pages or [[]]
    )
    return reduce(
        DataFrame.unionByName, (df.select("*", inline(page)) for page in option_arrays)
    )


def match_baseline_runs(runs: DataFrame) -> DataFrame:
    """Map each tuned run to its ``baseline_run_id``, the latest baseline run with the same model and profile."""
    runs = validate_runs(runs)
    baselines = latest(
        runs.filter(col("eval_mode") == BASELINE), BACKBONE_KEYS, _START_ORDER
    )
    return (
        runs.filter(col("eval_mode") == TUNED)
        .join(
            baselines.select(*BACKBONE_KEYS, col("run_id").alias("baseline_run_id")),
            list(BACKBONE_KEYS),
        )
        .select("run_id", "baseline_run_id")
    )


def default_report_path() -> Column:
    """Return a run's default report path: next to its checkpoint or, for a baseline, in a folder named after its backbone."""
    sanitized_name = translate("model_name", "/", "_")
    model_tag = when(_is_set("model_override"), col("model_override")).otherwise(
        sanitized_name
    )
    checkpoint_parent = regexp_extract("checkpoint_path", r"(?s)^.*/", 0)
    folder = when(
        col("baseline"), format_string("outputs/baseline_%s/", model_tag)
    ).otherwise(checkpoint_parent)
    return concat(folder, lit(REPORT_NAME))


def get_latest_run_per_path(runs: DataFrame) -> DataFrame:
    """Return the most recently started run for each ``report_path``."""
    return latest(runs, ["report_path"], _START_ORDER)
