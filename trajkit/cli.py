"""The jobs from a shell: ``python -m trajkit <command> --help``."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from trajkit.models.ready_made import (
    BASE_MODEL,
    TEXT_ENCODER,
    TONE_CLASSIFIER,
    Network,
    SavedNetworks,
    chat_networks_to_df,
)
from trajkit.models.scorers import WordScorer
from trajkit.models.tuning import Schedule
from trajkit.operators.configurations import dry_run
from trajkit.operators.leakage import (
    classify_leakage,
    build_leakage_keys,
    count_leakage,
)
from trajkit.operators.overlap import NGRAM_SIZE
from trajkit.operators.split import DEFAULT_SPLIT, SplitRule, with_split
from trajkit.plans import dataset, finetuning, reporting
from trajkit.plans.configured import (
    ConfiguredData,
    evaluate_configured,
    export_configured_feeds,
    get_pairs_and_split_rule,
)
from trajkit.plans.evaluation import (
    METRICS,
    evaluate,
    select_held_out_pairs,
    get_requested_runs,
)
from trajkit.plans.extra_metrics import DEFAULT_SUITE, SuiteSettings, run_extra_metrics
from trajkit.plans.feeds import STAGES, prepare_feeds
from trajkit.plans.incremental import PairStore
from trajkit.plans.inference import (
    Models,
    generate_replies,
    filter_runs_with_models,
    score_with_models,
)
from trajkit.plans.lasting_split import PersistentSplit
from trajkit.plans.saved_models import CHAT, evaluate_models, run_best_of_n
from trajkit.plans.scoring import score_and_measure
from trajkit.plans.versions import save_thread_split, split_versions
from trajkit.queries.catalog import all_queries
from trajkit.sources.manifest import MANIFEST_DIR_CONF
from trajkit.sources.reports import read_report_tree
from trajkit.sources.schemas import TABLE_SCHEMAS
from trajkit.sources.scratch import clear_scratch
from trajkit.sources.shards import (
    DEFAULT_SHARD_ROWS,
    read_shards,
    stream_shards,
    write_shards,
)
from trajkit.sources.tables import Tables, save_table
from trajkit.streaming.shards import ShardIngest

_MAX_DISPLAY_ROWS = 100


def _show(rows: DataFrame, vertical: bool = False) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False, vertical=vertical)


def _show_split_sizes(pairs: DataFrame) -> None:
    _show(pairs.groupBy("folder", "split").count().orderBy("folder", "split"))


def _rule(args: argparse.Namespace) -> SplitRule:
    return SplitRule(args.test_share, args.seed)


def _get_load_settings(args: argparse.Namespace) -> dataset.LoadSettings:
    return dataset.LoadSettings(args.source, args.threshold, _rule(args), args.strict)


def _load_pairs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return dataset.load_filtered_pairs(spark, args.shards, _get_load_settings(args))


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate, filter and split shards into train and test tables."""
    print(
        json.dumps(
            dataset.build_dataset(
                spark, args.shards, args.out, _get_load_settings(args)
            ).counts
        )
    )


def _split(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write train and test tables in which each folder of shards is split on its own."""
    _show_split_sizes(
        split_versions(spark, args.shards, args.out, _get_load_settings(args))
    )


def _thread_split(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write train and test tables that share no comment thread."""
    _show_split_sizes(
        save_thread_split(_load_pairs(spark, args), args.out, _rule(args))
    )


def _lasting_split(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write train and test tables in which the pairs of earlier runs into this folder keep their sides."""
    pairs = PersistentSplit(spark, f"{args.out}/sides", _rule(args)).with_split(
        _load_pairs(spark, args)
    )
    _show_split_sizes(save_table(pairs, f"{args.out}/pairs", partition_by="split"))


def _leakage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the test pairs whose whole content, prompt or thread is also in the train split."""
    origin = ["folder", "source"]
    keys = with_split(
        build_leakage_keys(_load_pairs(spark, args), *origin), _rule(args)
    )
    _show(count_leakage(classify_leakage(keys), origin).orderBy(*origin))


def _inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show each split's distributions of turns and tokens, and its first pairs."""
    inspection = dataset.inspect_dataset(
        spark, args.shards, _get_load_settings(args), args.samples
    )
    _show(inspection.profile.orderBy("split", "measure"))
    _show(inspection.previews.orderBy("split", "split_rank"), vertical=True)


def _feeds(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the files that the supervised and the preference stage read."""
    prepare_feeds(spark, args.shards, args.out, args.stage, _get_load_settings(args))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the kept pairs back as crawler shards."""
    print(write_shards(_load_pairs(spark, args), args.out, args.max_rows))


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Measure the logged runs on the test split and write their tables and reports."""
    if args.report_path and args.run_id is None:
        raise ValueError("--report-path needs --run-id.")
    logs, extra = Tables(spark, args.tables), None
    if args.config_id is None:
        pairs = _load_pairs(spark, args)
        rule = _rule(args)
    else:
        pairs, rule = get_pairs_and_split_rule(
            logs["train_configs"],
            args.config_id,
            read_shards(spark, args.shards),
            args.seed,
        )
    evaluation = evaluate(
        logs, select_held_out_pairs(pairs, rule, args.max_eval), args.run_id
    ).save(args.out)
    _show(evaluation.runs.select("run_id", "status", *METRICS).orderBy("run_id"))
    if args.extra_metrics:
        suite = SuiteSettings(
            args.ngram_size, args.max_training_docs, args.feature_width, args.classifier
        )
        extra = run_extra_metrics(
            logs, pairs, f"{args.out}/extra_metrics", rule, suite, args.run_id
        )
        _show(extra.orderBy("run_id"))
    paths = {args.run_id: args.report_path} if args.report_path else None
    reporting.export_reports(
        evaluation, f"{args.out}/reports", paths, args.num_samples, extra
    )


def _load_saved_models(
    spark: SparkSession, args: argparse.Namespace, *shared: str
) -> tuple[DataFrame, DataFrame, SavedNetworks]:
    tables = Tables(spark, args.tables)
    runs = get_requested_runs(tables, args.run_id)
    test = select_held_out_pairs(_load_pairs(spark, args), _rule(args), args.max_eval)
    return runs, test, SavedNetworks.named_by(runs, tables["networks"], *shared)


def _evaluate_models(spark: SparkSession, args: argparse.Namespace) -> None:
    """Measure the runs on the test split straight from their saved networks."""
    _show(evaluate_models(*_load_saved_models(spark, args), args.out).orderBy("run_id"))


def _best_of_n(spark: SparkSession, args: argparse.Namespace) -> None:
    """Let each run's model write its candidates for the test prompts, and its judge rank them."""
    _show(
        run_best_of_n(
            *_load_saved_models(spark, args), args.out, args.draw_seed
        ).summary.orderBy("run_id")
    )


def _write_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Let the runs' saved networks write their replies and every other log that evaluate reads."""
    runs, test, networks = _load_saved_models(
        spark, args, args.classifier, args.encoder
    )
    runs = filter_runs_with_models(runs, networks)
    models = Models.saved(networks, args.classifier, args.encoder)
    logs = score_with_models(
        runs,
        test,
        generate_replies(runs, test, models.load_chat, args.out),
        models,
        args.out,
    )
    save_table(logs.as_declared("eval_runs", runs), logs.path("eval_runs"))


def _tune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fine-tune a saved chat network for each training configuration, and save the results as a networks table."""
    tables = Tables(spark, args.tables)
    base = Network.required(tables["networks"], CHAT, args.base_model)
    configs = tables["train_configs"]
    schedule = Schedule(
        **{setting.name: getattr(args, setting.name) for setting in fields(Schedule)}
    )
    tuned = finetuning.fine_tune(
        _load_configured_data(spark, args),
        configs,
        base,
        args.out,
        args.stage,
        schedule,
        args.resume,
    )
    final = {
        f"{args.out}/{config}/final": model for config, model in tuned.models.items()
    }
    first_id = tables["networks"].selectExpr("max(network_id) + 1").first()[0]
    save_table(
        chat_networks_to_df(spark, final, first_id),
        Tables(spark, args.out).path("networks"),
    )
    _show(tuned.history.filter("split = 'test'").orderBy("config_id", "step"))


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Judge the test pairs with a reward model."""
    scorer = WordScorer(
        spark.read.schema(TABLE_SCHEMAS["scorer_weights"]).parquet(args.model)
    )
    _show(
        score_and_measure(
            select_held_out_pairs(_load_pairs(spark, args), _rule(args), args.max_eval),
            scorer,
            args.out,
        )
    )


def _dry_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show what data each training configuration would get."""
    configs = Tables(spark, args.tables)["train_configs"]
    _show(
        dry_run(configs, read_shards(spark, args.shards), args.seed).orderBy(
            "config_id"
        )
    )


def _load_configured_data(
    spark: SparkSession, args: argparse.Namespace
) -> ConfiguredData:
    configs = Tables(spark, args.tables)["train_configs"]
    return ConfiguredData.load(
        configs, read_shards(spark, args.shards), args.config_id, args.seed
    )


def _config_feeds(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write both stages' files for each training configuration, under its own settings."""
    export_configured_feeds(_load_configured_data(spark, args), args.out)


def _config_evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Measure the logged runs on the test split of each training configuration."""
    measured = evaluate_configured(
        Tables(spark, args.tables),
        _load_configured_data(spark, args),
        args.out,
        args.run_id,
    )
    _show(measured.orderBy("config_id", "run_id"))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the shards that were never loaded to a lasting pair table."""
    print(
        f"{PairStore(spark, args.out, args.threshold).load_new_shards(args.shards)} new shards"
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream arriving shards into a lasting pair table."""
    job = ShardIngest(spark, args.out, args.threshold, note_types=True)
    job.start(stream_shards(spark, args.shards), args.every).awaitTermination()


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a tree of JSON reports into metrics, and compare checkpoints with their baselines."""
    saved = read_report_tree(spark, args.reports)
    reporting.ingest_reports(saved, args.out)
    _show(
        reporting.compare_with_baselines(saved, args.out).orderBy("report_id", "metric")
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    result = all_queries()[args.name](spark, args.tables)
    _show(save_table(result, f"{args.out}/{args.name}") if args.out else result)


def _build_parser() -> argparse.ArgumentParser:
    folders = {
        "shards": "folder of Parquet shards; may hold wildcards, or name one table of landed rows",
        "tables": "folder of the settings and log tables",
        "model": "Parquet table of word and weight",
        "reports": "folder with JSON reports at any depth",
        "out": "output folder",
    }
    filtering = argparse.ArgumentParser(add_help=False)
    filtering.add_argument(
        "--threshold",
        type=float,
        default=0.0,
        help="keep pairs with a greater score_delta",
    )
    seeded = argparse.ArgumentParser(add_help=False)
    seeded.add_argument(
        "--seed", type=int, default=DEFAULT_SPLIT.seed, help="seed of the split"
    )
    configured = argparse.ArgumentParser(add_help=False, parents=[seeded])
    configured.add_argument(
        "--config-id", type=int, help="take only this training configuration"
    )
    loading = argparse.ArgumentParser(add_help=False, parents=[filtering, seeded])
    loading.add_argument(
        "--source", help="take only the shards whose names start with this"
    )
    loading.add_argument(
        "--test-share",
        type=float,
        default=DEFAULT_SPLIT.test_share,
        help="share of pairs held out",
    )
    loading.add_argument(
        "--strict", action="store_true", help="stop at an unreadable row"
    )
    judging = argparse.ArgumentParser(add_help=False, parents=[loading])
    judging.add_argument(
        "--max-eval", type=int, help="use only this many test pairs (default: all)"
    )

    parser = argparse.ArgumentParser(prog="trajkit")
    parser.add_argument(
        "--manifest",
        help="folder in which what is known about shard files is kept between runs",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, options: argparse.ArgumentParser | None, *paths: str
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=run.__doc__, parents=[options] if options else []
        )
        for path in paths:
            added.add_argument(
                path, help=folders[path], type=lambda text: text.rstrip("/")
            )
        added.set_defaults(run=run)
        return added

    command(_build, loading, "shards", "out")
    command(_split, loading, "shards", "out")
    command(_thread_split, loading, "shards", "out")
    command(_lasting_split, loading, "shards", "out")
    command(_leakage, loading, "shards")
    command(_inspect, loading, "shards").add_argument(
        "--samples", type=int, default=2, help="pairs shown per split"
    )
    command(_dry_run, seeded, "shards", "tables")
    command(_config_feeds, configured, "shards", "tables", "out")
    command(_config_evaluate, configured, "shards", "tables", "out").add_argument(
        "--run-id", type=int
    )
    command(_feeds, loading, "shards", "out").add_argument(
        "--stage", choices=STAGES, default="both"
    )
    command(_export, loading, "shards", "out").add_argument(
        "--max-rows", type=int, default=DEFAULT_SHARD_ROWS
    )
    command(_load, filtering, "shards", "out")
    command(_score, judging, "shards", "model", "out")
    command(_watch, filtering, "shards", "out").add_argument(
        "--every", help="keep running, as in '5 minutes'"
    )
    command(_evaluate_models, judging, "shards", "tables", "out").add_argument(
        "--run-id", type=int
    )

    tuning = command(_tune, configured, "shards", "tables", "out")
    tuning.add_argument("--stage", choices=finetuning.STAGES, default="both")
    tuning.add_argument(
        "--base-model", default=BASE_MODEL, help="path of the network to start from"
    )
    tuning.add_argument(
        "--resume",
        action="store_true",
        help="continue from the latest checkpoints under <out>",
    )
    for setting in fields(Schedule):
        tuning.add_argument(
            f"--{setting.name.replace('_', '-')}",
            type=setting.type,
            default=setting.default,
        )

    writing = command(_write_logs, judging, "shards", "tables", "out")
    writing.add_argument("--run-id", type=int, help="take only this run")
    writing.add_argument(
        "--classifier", default=TONE_CLASSIFIER, help="path of the tone classifier"
    )
    writing.add_argument(
        "--encoder", default=TEXT_ENCODER, help="path of the text encoder"
    )

    drawing = command(_best_of_n, judging, "shards", "tables", "out")
    drawing.add_argument("--run-id", type=int, help="take only this run")
    drawing.add_argument(
        "--draw-seed", type=int, default=0, help="seed of the sampled replies"
    )

    evaluating = command(_evaluate, judging, "shards", "tables", "out")
    evaluating.add_argument("--run-id", type=int, help="evaluate only this run")
    evaluating.add_argument(
        "--config-id",
        type=int,
        help="take source, threshold and test share from this training",
    )
    evaluating.add_argument(
        "--report-path", help="where under <out>/reports that run's report goes"
    )
    evaluating.add_argument(
        "--num-samples",
        type=int,
        default=reporting.DEFAULT_NUM_SAMPLES,
        help="samples per report",
    )
    evaluating.add_argument(
        "--extra-metrics",
        action="store_true",
        help="add diversity, MAUVE, overlap and tone",
    )
    evaluating.add_argument(
        "--ngram-size",
        type=int,
        default=NGRAM_SIZE,
        help="words in a row that count as copied",
    )
    evaluating.add_argument(
        "--max-training-docs",
        type=int,
        help="index only this many replies (default: all)",
    )
    evaluating.add_argument(
        "--feature-width",
        type=int,
        default=DEFAULT_SUITE.feature_width,
        help="values per vector",
    )
    evaluating.add_argument(
        "--classifier",
        default=DEFAULT_SUITE.classifier,
        help="name of the tone classifier",
    )

    command(_compare, None, "reports", "out")
    querying = command(_query, None, "tables")
    querying.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="one of %(choices)s"
    )
    querying.add_argument("--out", help="also save the result as <out>/<name>")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("trajkit").setLevel(logging.INFO)
    quiet = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    spark = SparkSession.builder.appName("trajkit").config(map=quiet).getOrCreate()
    if args.manifest:
        spark.conf.set(MANIFEST_DIR_CONF, args.manifest)
    try:
        args.run(spark, args)
    except (FileNotFoundError, ValueError) as error:
        print(f"trajkit: {error}", file=sys.stderr)
        return 1
    finally:
        clear_scratch()
    return 0
