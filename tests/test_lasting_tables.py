"""Test that incrementally merged tables match a full load, regardless of batch order, replays or failures."""

import json
import shutil
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, timestamp_at, make_df, shard_row
from trajkit.operators.logs import SCORE_SUBJECTS, get_latest_scores
from trajkit.plans.current import CurrentMetrics, CurrentScores
from trajkit.plans.dataset import load_filtered_pairs
from trajkit.sources import keyed_table
from trajkit.sources.files import HadoopFileSystem
from trajkit.sources.keyed_table import KeyedTable
from trajkit.sources.tables import Tables


@contextmanager
def stopped_before_publishing():
    """Interrupt a job after it writes its data files but before it commits its metadata."""

    def interrupt(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFileSystem, "write_json", interrupt)
        yield


def test_scores_are_independent_of_batch_order_replays_and_interruptions(
    spark, awkward_dir, out
):
    scores = Tables(spark, awkward_dir)["pair_scores"]
    scores = scores.filter(scores.subject.isin(*SCORE_SUBJECTS))
    early = scores.filter(scores.scored_at < timestamp_at(60))
    late = scores.filter(scores.scored_at >= timestamp_at(60))
    table = CurrentScores(spark, out)
    table.merge(late)
    with stopped_before_publishing():
        table.merge(early)
    assert_same_rows(table.read(), get_latest_scores(late))
    for batch in (early, late):
        table.merge(batch)
    assert_same_rows(CurrentScores(spark, out).read(), get_latest_scores(scores))


def test_newer_report_replaces_all_metrics_for_its_path(spark, out):
    table = CurrentMetrics(spark, out)

    def merge_and_read(minute, body=None, **metrics):
        report = {
            "report_id": minute,
            "report_path": "r.json",
            "written_at": timestamp_at(minute),
        }
        report["body"] = body or json.dumps({"eval_mode": "dpo", **metrics})
        table.merge(make_df(spark, "eval_reports", [report]))
        return {row.metric: row.metric_value for row in table.read().collect()}

    assert merge_and_read(2, a=1, b=2) == {"a": 1, "b": 2}
    assert merge_and_read(3, b=5, c=6) == {"b": 5, "c": 6}
    assert merge_and_read(9, body="{ deliberately cut") == {"b": 5, "c": 6}
    assert merge_and_read(5) == {}
    assert merge_and_read(4, late=1) == {}


def totals(spark, out, **options):
    def sum_by_key(df):
        return df.groupBy("key").sum("total").toDF("key", "total")

    return KeyedTable(
        spark, out, "key bigint, total bigint", ["key"], sum_by_key, **options
    )


def make_unit_counts_df(spark, keys):
    return spark.range(keys).selectExpr("id AS key", "1L AS total")


def get_part_row_counts(table_dir):
    return sorted(
        pq.read_table(part).num_rows for part in Path(table_dir).glob("data-*")
    )


def test_merge_writes_only_its_batch_and_is_idempotent(spark, out):
    table = totals(spark, out)
    for num_keys, batch_id in (2600, 0), (10, 1), (10, 1):
        table.merge(make_unit_counts_df(spark, num_keys), batch_id)
    assert dict(table.read().collect()) == {
        key: 2 if key < 10 else 1 for key in range(2600)
    }
    assert get_part_row_counts(out) == [10, 2600]


def test_compacts_small_parts_without_rewriting_large_part(spark, out, monkeypatch):
    monkeypatch.setattr(keyed_table, "_READABLE_VERSIONS", 1)
    table = totals(spark, out, max_parts=2)
    table.merge(make_unit_counts_df(spark, 20_000))
    (large_part,) = Path(out).glob("data-*")
    for num_keys in (1, 2, 3):
        table.merge(make_unit_counts_df(spark, num_keys))
    assert dict(table.read().filter("total > 1").collect()) == {0: 4, 1: 3, 2: 2}
    assert large_part.exists() and get_part_row_counts(out) == [3, 20_000]


def test_writer_deletes_only_its_own_unreferenced_files(spark, out, monkeypatch):
    monkeypatch.setattr(keyed_table, "_READABLE_VERSIONS", 1)
    for num_versions in (1, 2):
        table = totals(spark, out, max_parts=1)
        for num_keys in range(1, num_versions + 1):
            table.merge(make_unit_counts_df(spark, num_keys))
    assert dict(table.read().collect()) == {0: 3, 1: 1}
    assert get_part_row_counts(out) == [1, 2]
