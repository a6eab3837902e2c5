import json
from pathlib import Path

import pytest

from trajkit.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_command


def test_dataset_commands(run, crawl, out):
    assert (
        json.loads(
            run("build", crawl, out, "--source", "forum", "--test-share", "0.5")
        )["test"]
        == 15
    )
    assert "[assistant] a good answer..." in run("inspect", crawl, "--samples", "1")
    run("feeds", crawl, out, "--stage", "dpo")
    assert Path(out, "dpo", "split=test").is_dir() and not Path(out, "sft").exists()
    assert run("export", crawl, out, "--threshold", "2").strip() == f"{out}/shards"
    assert run("load", crawl, f"{out}/loaded-once") == "4 new shards\n"


def test_watch_command_ingests_new_shards(spark, run, crawl, out):
    run("watch", crawl / "nested", out)
    (pair,) = spark.read.parquet(f"{out}/pairs").collect()
    assert (pair.folder, pair.source, pair.row_index) == ("nested", "forum", 0)


def test_evaluation_commands(run, awkward_dir, out):
    shards_path = f"{awkward_dir}/shard_rows.parquet"
    single_run_args = ("--run-id", "1", "--report-path", "one.json")
    assert "|ok " in run(
        "evaluate", shards_path, awkward_dir, out, *single_run_args, "--extra-metrics"
    )
    assert "extra_metrics.mauve.mauve" in run(
        "compare", f"{out}/reports", f"{out}/compared"
    )
    assert "first_turn" in run(
        "score",
        shards_path,
        f"{awkward_dir}/scorer_weights.parquet",
        out,
        "--max-eval",
        "5",
    )
    assert "mean_spread" in run("query", awkward_dir, "best_of_n_summary", "--out", out)


def test_split_command_splits_by_folder(run, awkward_dir, out):
    assert "|test " in run("split", f"{awkward_dir}/shard_rows.parquet", out)


def test_run_without_saved_model_is_rejected_and_generates_no_candidates(
    spark, run, awkward_dir, out
):
    args = f"{awkward_dir}/shard_rows.parquet", awkward_dir, out, "--run-id", "1"
    assert "|no_model" in run("evaluate-models", *args)
    assert (
        "mean_spread" in run("best-of-n", *args)
        and spark.read.parquet(f"{out}/candidates").isEmpty()
    )


def test_missing_directory_is_reported_without_traceback(spark, capsys, out):
    assert main(["inspect", out]) == 1
    assert "no Parquet shards" in capsys.readouterr().err
