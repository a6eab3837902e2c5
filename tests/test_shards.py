"""Test reading and writing directories of crawler shards, and building datasets from them."""

import json
import re
import shutil
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_same_rows,
    shard_row,
    run_duckdb_query,
    write_rows,
    write_shard,
)
from trajkit.operators.split import SplitRule
from trajkit.operators.validation import InvalidRowError
from trajkit.plans.dataset import (
    EmptyDatasetError,
    LoadSettings,
    build_dataset,
    inspect_dataset,
    load_filtered_pairs,
)
from trajkit.queries import exports, exports_sql
from trajkit.sources.manifest import SkippedShardError


def write_votes(path, score_deltas):
    turns = {name: [shard_row(0)[name]] for name in ("prompt", "chosen", "rejected")}
    pq.write_table(pa.table({**turns, "score_delta": score_deltas}), path)


def test_loads_shards_with_mixed_score_delta_types(spark, tmp_path):
    arrays = [
        pa.array([3]),
        pa.array([2.5]),
        pa.array([4], pa.int32()),
        pa.array(["1.5"]),
        pa.array([Decimal("0.5")]),
    ]
    for i, score_deltas in enumerate(arrays):
        write_votes(tmp_path / f"a [b]+%41_shard_{i}.parquet", score_deltas)
    assert sorted(
        row.score_delta for row in load_filtered_pairs(spark, str(tmp_path)).collect()
    ) == [0.5, 1.5, 2.5, 3, 4]


def test_strict_load_fails_on_skipped_shard_and_duplicate_id(spark, tmp_path, out):
    write_rows(
        tmp_path / "forum_shard_00000.parquet",
        "shard_rows",
        [shard_row(7), shard_row(7)],
    )
    with pytest.raises(ValueError, match="1 ids belong to more than one pair"):
        build_dataset(spark, str(tmp_path), out, LoadSettings(strict=True))
    write_shard(tmp_path / "_shard_00001.parquet", [shard_row(0)])
    assert load_filtered_pairs(spark, str(tmp_path)).count() == 2
    with pytest.raises(SkippedShardError, match="_shard_00001"):
        load_filtered_pairs(spark, str(tmp_path), LoadSettings(strict=True))


def test_build_reports_counts_and_overwrites_output_on_rerun(spark, crawl, out):
    first = build_dataset(spark, str(crawl), out)
    assert first.counts == dict(
        total_rows=53, invalid=1, loaded=52, kept=50, dropped=2, train=47, test=3
    )

    second = build_dataset(
        spark,
        str(crawl),
        out,
        LoadSettings(threshold=1.0, split=SplitRule(0.25, seed=1)),
    )
    assert Counter(
        row.split for row in spark.read.parquet(f"{out}/pairs").collect()
    ) == {"train": 15, "test": 5}
    assert second.quarantine.count() == 1
    assert_same_rows(
        second.pairs.select("pair_id", "split"), second.index.select("pair_id", "split")
    )
    assert json.loads(Path(out, "summary.json").read_text())["counts"] == second.counts


@pytest.mark.parametrize(
    ("folder", "settings", "error", "message"),
    [
        ("missing", LoadSettings(), FileNotFoundError, "no Parquet shards"),
        (
            "",
            LoadSettings(source="Forum"),
            EmptyDatasetError,
            "no readable row for the source 'Forum'",
        ),
        ("", LoadSettings(threshold=5.0), EmptyDatasetError, "score_delta above 5.0"),
        (
            "",
            LoadSettings(strict=True),
            InvalidRowError,
            "Row 2 of .*spoilt_shard_00000",
        ),
    ],
)
def test_failed_loads_raise_descriptive_errors(
    spark, crawl, out, folder, settings, error, message
):
    with pytest.raises(error, match=message):
        build_dataset(spark, str(crawl / folder), out, settings)
    with pytest.raises(error, match=message):
        load_filtered_pairs(spark, str(crawl / folder), settings)
    assert not Path(out).exists()


def test_inspect_dataset_filters_by_source(spark, crawl):
    inspection = inspect_dataset(
        spark, str(crawl), LoadSettings(source="news"), samples=3
    )
    assert {(row.split, row.pairs) for row in inspection.profile.collect()} == {
        ("train", 19),
        ("test", 1),
    }
    assert Counter(row.split for row in inspection.previews.collect()) == {
        "train": 3,
        "test": 1,
    }


def test_export_query_returns_all_retained_pairs(spark, data_dir):
    exported_df = exports.shard_export(spark, data_dir).drop("out_file")
    assert_same_rows(
        exported_df, run_duckdb_query(exports_sql.EXPORTED_PAIR_SIZES, data_dir)
    )
