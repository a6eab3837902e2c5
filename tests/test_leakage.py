"""Test train/test leakage detection, the thread-level split and the persistent split, using synthetic conversations."""

import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import array, col, expr, lit, struct

from tests.helpers import shard_row, write_shard
from tests.test_split import reference_split, ids
from trajkit.cli import main
from trajkit.operators.leakage import (
    classify_leakage,
    build_leakage_keys,
    count_leakage,
    with_thread_split,
)
from trajkit.operators.split import SplitRule
from trajkit.plans.lasting_split import PersistentSplit
from trajkit.sources.files import HadoopFileSystem

TURNS_TYPE = "array<struct<role: string, content: string>>"
PAIRS_SCHEMA = f"pair_id long, split string, prompt {TURNS_TYPE}, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"


def make_turns(*contents, role="user"):
    return [(role, content) for content in contents]


def test_classifies_test_pairs_by_closest_training_match(spark):
    system = make_turns("be kind", role="system")
    yes = make_turns("yes")
    no = make_turns("no")
    train = [
        (make_turns("a", "b"), yes),
        (system + make_turns("c"), yes),
        ([], yes),
        (system, yes),
        (make_turns(None), yes),
    ]
    test = [
        (make_turns("a", "b"), yes, "same_pair"),
        (make_turns("a", "b"), no, "same_prompt"),
        (make_turns("a", "x"), yes, "same_thread"),
        (make_turns("c"), yes, "same_thread"),
        (system + make_turns("d"), yes, "unrelated"),
        (system + make_turns("d"), no, "unrelated"),
        (make_turns("a", role=None), yes, "unrelated"),
        (make_turns(""), yes, "unrelated"),
        ([], yes, "same_pair"),
        ([], no, "unrelated"),
        (system, no, "unrelated"),
    ]
    rows = [(~i, "train", *pair, no) for i, pair in enumerate(train)]
    rows += [
        (i, "test", prompt, chosen, no) for i, (prompt, chosen, _) in enumerate(test)
    ]
    leakage_df = classify_leakage(
        build_leakage_keys(spark.createDataFrame(rows, PAIRS_SCHEMA), "split")
    )
    assert [row.kinship for row in sorted(leakage_df.collect())] == [
        expected for *_, expected in test
    ]
    assert count_leakage(leakage_df, []).collect() == [
        (11, 2, 1, 2, pytest.approx(5 / 11))
    ]


def test_thread_split_keeps_threads_together_and_assigns_oversized_thread_to_train(
    spark, cluster_like
):
    def user_turn(col_name):
        return array(
            struct(
                lit("user").alias("role"), col(col_name).cast("string").alias("content")
            )
        )

    df = ids(spark, 9000).withColumn(
        "thread", expr("if(pair_id % 3 = 0, -1, pair_id div 10)")
    )
    pairs = df.withColumns(
        {
            "prompt": user_turn("thread"),
            "chosen": user_turn("pair_id"),
            "rejected": user_turn("thread"),
        }
    )
    rows = with_thread_split(pairs).select("thread", "split").collect()
    thread_splits = defaultdict(set)
    for thread, split in rows:
        thread_splits[thread].add(split)
    assert (
        len(rows) == 9000
        and thread_splits[-1] == {"train"}
        and all(len(s) == 1 for s in thread_splits.values())
    )
    assert 450 <= sum(split == "test" for _, split in rows) < 450 + 8


def test_thread_split_handles_empty_input(spark):
    assert with_thread_split(spark.createDataFrame([], PAIRS_SCHEMA)).collect() == []


def test_persistent_split_preserves_assignments_and_exact_test_size_as_data_grows(
    spark, out, monkeypatch
):
    def interrupt(*args):
        raise InterruptedError

    rule = SplitRule(0.25)
    persistent_split = PersistentSplit(spark, out, SplitRule(0.25))
    assert [persistent_split.admit(ids(spark, count)) for count in (0, 61, 30)] == [
        0,
        1,
        1,
    ]
    initial_rows = {
        (pair_id, 1, split) for pair_id, split, _ in reference_split(61, rule)
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFileSystem, "write_json", interrupt)
        persistent_split.admit(ids(spark, 200))
    assert set(persistent_split.read().collect()) == initial_rows

    assert (
        PersistentSplit(spark, out, rule).admit(ids(spark, 503).union(ids(spark, 300)))
        == 2
    )
    updated_rows = persistent_split.read().collect()
    assert len(updated_rows) == 503 and sum(
        row.split == "test" for row in updated_rows
    ) == math.ceil(503 / 4)
    assert set(persistent_split.read(edition=1).collect()) == initial_rows
    with pytest.raises(ValueError, match="was made under"):
        PersistentSplit(spark, out, SplitRule(0.25, seed=1))


def test_cli_splits_growing_crawl_and_reports_leakage(spark, crawl, out, capsys):
    def run_split(command):
        assert (
            main([command, str(crawl), f"{out}/{command}", "--test-share", "0.2"]) == 0
        )
        return set(
            spark.read.parquet(f"{out}/{command}/pairs")
            .select("pair_id", "split")
            .collect()
        )

    before = run_split("lasting-split")
    write_shard(
        crawl / "news_shard_00001.parquet", [shard_row(i) for i in range(100, 150)]
    )
    after = run_split("lasting-split")
    assert before < after and sum(split == "test" for _, split in after) == 20
    assert len(run_split("thread-split")) == 100
    assert (
        main(["leakage", str(crawl)]) == 0 and "leaked_share" in capsys.readouterr().out
    )
