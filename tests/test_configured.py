"""Tests for feeds and evaluation driven by training configs. All conversations and scores are synthetic."""

import json
from collections import Counter
from pathlib import Path

import pytest

from tests.helpers import timestamp_at, shard_row, write_tables
from trajkit.cli import main
from trajkit.plans.configured import read_configured_feed
from trajkit.plans.feeds import FEEDS


@pytest.fixture(scope="module")
def run(tmp_path_factory):
    """Return a CLI runner over 20 pairs, each uniquely identified by its score margin."""
    configs = [("v0", 0.25), ("v0", 0.5), ("gone", 0.5)]
    scores = [
        (pair_id, subject, score)
        for pair_id in range(20)
        for subject, score in [("chosen", 2**pair_id), ("rejected", 0)]
    ]
    tables_dir = write_tables(
        tmp_path_factory.mktemp("configured"),
        shard_rows=[shard_row(pair_id) for pair_id in range(20)],
        train_configs=[
            dict(config_id=n, folder=name, test_split=fraction)
            for n, (name, fraction) in enumerate(configs)
        ],
        eval_runs=[
            dict(
                run_id=1,
                baseline=True,
                model_name="m",
                reward_model="j",
                best_of_n=0,
                started_at=timestamp_at(0),
            )
        ],
        pair_scores=[
            dict(run_id=1, pair_id=pair_id, subject=subject, score=score)
            for pair_id, subject, score in scores
        ],
    )
    return lambda command, *args: main(
        [command, f"{tables_dir}/shard_rows.parquet", tables_dir, *args]
    )


def test_feeds_and_evaluation_use_same_split_for_config(spark, run, out):
    assert run("config-feeds", f"{out}/feeds") == 0
    other_config_paths = set(Path(out, "feeds", "config_id=1").rglob("*"))
    assert run("config-feeds", f"{out}/feeds", "--config-id", "0", "--seed", "7") == 0
    assert set(Path(out, "feeds", "config_id=1").rglob("*")) == other_config_paths
    assert (
        json.loads(Path(out, "feeds", "config_id=2", "_status.json").read_text())[
            "status"
        ]
        == "no_files"
    )

    sft_df, dpo_df = (
        read_configured_feed(spark, f"{out}/feeds", stage)[
            "config_id", "split", "pair_id"
        ]
        for stage in FEEDS
    )
    feed_rows = sorted(sft_df.collect())
    assert feed_rows == sorted(dpo_df.collect())
    assert Counter(row[:2] for row in feed_rows) == {
        (0, "train"): 15,
        (0, "test"): 5,
        (1, "train"): 10,
        (1, "test"): 10,
    }

    expected_mean_delta = (
        sum(2**row.pair_id for row in feed_rows if row[:2] == (0, "test")) / 5
    )
    for command in ("config-evaluate", "evaluate"):
        assert run(command, f"{out}/{command}", "--config-id", "0", "--seed", "7") == 0
        metrics = dict(
            spark.read.parquet(f"{out}/{command}/metrics")["metric", "value"].collect()
        )
        assert (metrics["full_num_eval"], metrics["full_mean_delta"]) == (
            5,
            expected_mean_delta,
        )


def test_unknown_config_is_rejected(spark, run, out, capsys):
    assert run("config-feeds", out, "--config-id", "9") == 1
    assert "no training configuration 9" in capsys.readouterr().err
