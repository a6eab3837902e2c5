import json
from pathlib import Path

import pytest

from tests.helpers import assert_same_rows, chat, make_df, shard_row, write_shard
from trajkit.operators.split import with_split
from trajkit.operators.validation import parse_pairs_above_threshold
from trajkit.plans.dataset import LoadSettings
from trajkit.plans.feeds import SFT_FEED, export_first_turns, prepare_feeds


def make_pairs_df(spark, *rows):
    return parse_pairs_above_threshold(make_df(spark, "shard_rows", list(rows)))


def test_sft_feed_writes_json_lines_with_explicit_nulls(spark, out):
    # Synthetic conversation turns.
    rows = shard_row(1, prompt=chat(None), chosen=chat("")), shard_row(
        2, prompt=[], chosen=[]
    )
    pairs_df = with_split(make_pairs_df(spark, *rows))
    for _ in range(2):
        SFT_FEED.write(pairs_df, out)
    records = [
        json.loads(line)
        for part in Path(out).glob("split=*/part-*")
        for line in part.read_text().splitlines()
    ]
    assert sorted(records, key=lambda record: record["pair_id"]) == [
        {"pair_id": 1, "messages": chat(None) + chat("")},
        {"pair_id": 2, "messages": []},
    ]


def test_restart_keeps_completed_stage_and_overwrites_partial_stage(spark, crawl, out):
    uninterrupted = prepare_feeds(spark, str(crawl), f"{out}/whole")

    resumed_dir = Path(out, "resumed")
    prepare_feeds(spark, str(crawl), str(resumed_dir), "sft")
    sft_mtimes = {
        path: path.stat().st_mtime_ns for path in (resumed_dir / "sft").rglob("*")
    }
    write_shard(resumed_dir / "dpo" / "split=train" / "part-0.parquet", [shard_row(0)])
    write_shard(crawl / "late_shard_00000.parquet", [shard_row(99)])
    resumed = prepare_feeds(spark, str(crawl), str(resumed_dir), "both")

    assert {
        path: path.stat().st_mtime_ns for path in (resumed_dir / "sft").rglob("*")
    } == sft_mtimes
    for stage in ("sft", "dpo"):
        assert_same_rows(resumed[stage], uninterrupted[stage])
    assert_same_rows(*(feed.select("pair_id", "split") for feed in resumed.values()))
    with pytest.raises(ValueError, match="other settings"):
        prepare_feeds(
            spark, str(crawl), str(resumed_dir), "dpo", LoadSettings(threshold=2.0)
        )


def test_first_turn_feed_contains_prompt_and_first_reply(spark, out):
    # Synthetic conversation turns.
    multi_turn_row = shard_row(
        1, prompt=chat("q"), chosen=chat("q", "first", "more?", "second")
    )
    first_turns_df, num_skipped = export_first_turns(
        make_pairs_df(spark, multi_turn_row, shard_row(2, rejected=chat("question 2"))),
        out,
    )
    (record,) = first_turns_df.toArrow().to_pylist()
    assert (record["chosen_first"], record["rejected_first"]) == (
        chat("q", "first"),
        chat("q", "a bad answer"),
    )
    assert num_skipped == 1
