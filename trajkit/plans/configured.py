"""Feed export and evaluation driven by training configurations, so that both use the same split."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trajkit.functions.keys import DEFAULT_SEED
from trajkit.operators.configurations import select_pairs_by_config, dry_run
from trajkit.operators.conversations import has_first_replies
from trajkit.operators.runs import OK, cross_join_runs
from trajkit.operators.split import DEFAULT_SPLIT, TEST, SplitRule, filter_split
from trajkit.operators.validation import parse_pairs_above_threshold, parse_valid_pairs
from trajkit.parallel import run_together
from trajkit.plans.evaluation import (
    HeldOutLogs,
    unpivot_metrics,
    get_requested_runs,
    with_metrics,
)
from trajkit.plans.feeds import FEEDS
from trajkit.sources.files import HadoopFileSystem, glob_escape
from trajkit.sources.scratch import materialize
from trajkit.sources.tables import Tables, save_table, create_small_dataframe

log = logging.getLogger(__name__)


def _filter_config(configs: DataFrame, config_id: int) -> DataFrame:
    matching = configs.filter(col("config_id") == config_id)
    if matching.isEmpty():
        raise ValueError(f"There is no training configuration {config_id}.")
    return matching


def get_pairs_and_split_rule(
    configs: DataFrame, config_id: int, rows: DataFrame, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, SplitRule]:
    """Return a configuration's filtered pairs and split rule, for use as inputs to other jobs."""
    config = _filter_config(configs, config_id).first()
    source_rows = rows.filter(
        (col("folder") == config.folder)
        & col("file_name").startswith(config.source_filter or "")
    )
    test_share = (
        DEFAULT_SPLIT.test_share if config.test_split is None else config.test_split
    )
    return parse_pairs_above_threshold(
        source_rows, config.score_delta_threshold or 0.0
    ), SplitRule(test_share, seed)


@dataclass(frozen=True)
class ConfiguredData:
    """The dry-run ``outcomes`` of a set of configurations, and the split ``pairs`` of those that passed."""

    outcomes: DataFrame
    pairs: DataFrame

    @classmethod
    def load(
        cls,
        configs: DataFrame,
        rows: DataFrame,
        config_id: int | None = None,
        seed: int = DEFAULT_SEED,
    ) -> "ConfiguredData":
        """Filter and split shard rows for one or all configurations. Dry-run failures are logged, not raised."""
        configs = configs if config_id is None else _filter_config(configs, config_id)
        outcomes = materialize(dry_run(configs, rows, seed))
        for failure in (
            outcomes.filter(col("status") != OK)
            .select("config_id", "status")
            .toLocalIterator()
        ):
            log.warning("Configuration %d cannot start: %s.", *failure)
        return cls(
            outcomes,
            select_pairs_by_config(configs, outcomes, parse_valid_pairs(rows), seed),
        )


def export_configured_feeds(data: ConfiguredData, out_dir: str) -> None:
    """Write ``config_id=<id>/stage=<stage>/split=<split>`` under ``out_dir``, with ``_status.json`` beside the stages.

    All configurations share one pass over the shards per stage. Their finished folders then take the place of their
    earlier ones; the folders of other configurations are left alone.
    """
    spark = data.pairs.sparkSession
    fs = HadoopFileSystem(spark)
    with fs.staging(out_dir) as staging:
        writes = (
            partial(feed.write, data.pairs, f"{staging}/{stage}", "config_id")
            for stage, feed in FEEDS.items()
        )
        run_together(spark, *writes)
        for outcome in data.outcomes.select(
            "config_id", "status", "train_pairs", "test_pairs"
        ).toLocalIterator():
            partition = f"config_id={outcome.config_id}"
            for stage in FEEDS if outcome.status == OK else ():
                fs.move(
                    f"{staging}/{stage}/{partition}",
                    f"{staging}/{partition}/stage={stage}",
                )
            fs.write_json(f"{staging}/{partition}/_status.json", outcome.asDict())
            fs.move(f"{staging}/{partition}", fs.vacate(f"{out_dir}/{partition}"))


def read_configured_feed(spark: SparkSession, out_dir: str, stage: str) -> DataFrame:
    """Read one stage's records for all configurations, with ``config_id``, ``stage`` and ``split`` columns."""
    feed = FEEDS[stage]
    path_glob = f"{glob_escape(out_dir)}/config_id=*/stage={stage}"
    schema = f"{feed.schema}, config_id bigint, stage string"
    if not HadoopFileSystem(spark).glob(path_glob):
        return create_small_dataframe(spark, [], schema)
    return spark.read.load(
        path_glob, feed.file_format, schema, basePath=out_dir, mode="FAILFAST"
    )


def evaluate_configured(
    logs: Tables, data: ConfiguredData, out_dir: str, run_id: int | None = None
) -> DataFrame:
    """Evaluate one or all runs on each configuration's test split, returning a row per valid combination.

    The logs are reduced once for all configurations. Writes the result as ``measured``, its long format as
    ``metrics``, and the ``status`` of all ``runs`` and ``configurations``.
    """
    runs = get_requested_runs(logs, run_id)
    test = filter_split(data.pairs, TEST).select(
        "config_id", "pair_id", has_first_replies().alias("has_replies")
    )
    test = materialize(test)
    option_cols = "status", "reward_model", "best_of_n"
    test_sizes = data.outcomes.filter(col("status") == OK).select(
        "config_id", "test_pairs"
    )
    config_runs = cross_join_runs(
        test_sizes, runs.filter(col("status") == OK).select("run_id", *option_cols)
    )
    results = with_metrics(
        config_runs, HeldOutLogs.read(logs, test, run_id), test, ["config_id", "run_id"]
    )
    results, *_ = run_together(
        logs.spark,
        lambda: save_table(results.drop(*option_cols), f"{out_dir}/measured"),
        lambda: save_table(runs.select("run_id", "status"), f"{out_dir}/runs"),
        lambda: save_table(
            data.outcomes.select("config_id", "status"), f"{out_dir}/configurations"
        ),
    )
    save_table(unpivot_metrics(results, "config_id", "run_id"), f"{out_dir}/metrics")
    return results
