"""Test per-group splits, the shard manifest and file renames, using synthetic turns."""

import hashlib
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, concat, lit

from tests.helpers import assert_same_rows, shard_row, write_shard
from trajkit.operators.split import SplitRule, with_split, with_split_per_group
from trajkit.plans.dataset import LoadSettings
from trajkit.plans.versions import split_versions
from trajkit.sources import task_files
from trajkit.sources.files import HadoopFileSystem
from trajkit.sources.manifest import MANIFEST_DIR_CONF, list_files, build_manifest
from trajkit.sources.task_files import rename_files

SHARD_NAME = "forum_shard_00000.parquet"


@pytest.mark.parametrize("share", [0, 0.3])
def test_per_group_split_matches_splitting_each_group_separately(spark, share):
    pairs = spark.range(3000).selectExpr(
        "id AS pair_id", "if(id < 1, 'one', 'many') AS folder"
    )
    rule = SplitRule(share)
    small_df, large_df = (
        with_split(pairs.filter(col("folder") == folder), rule)
        for folder in ("one", "many")
    )
    assert_same_rows(
        with_split_per_group(pairs, "folder", rule), small_df.union(large_df)
    )


def test_duplicate_ids_share_a_split_and_null_id_or_group_goes_to_train(spark):
    rows = [(pair_id, "twice") for pair_id in (1, 1, 2, 2, 3, 3)] + [
        (None, "no id"),
        (4, None),
    ]
    pairs = spark.createDataFrame(rows, "pair_id long, folder string")
    actual = with_split_per_group(pairs, "folder", SplitRule(0.1)).collect()
    test_id = min(
        (1, 2, 3), key=lambda pair_id: hashlib.md5(f"42:{pair_id}".encode()).hexdigest()
    )
    assert len(actual) == len(rows) and [
        row.pair_id for row in actual if row.split == "test"
    ] == [test_id, test_id]
    assert with_split_per_group(pairs.limit(0), "folder").isEmpty()


def test_split_parses_shards_once_and_writes_no_id_table(
    spark, crawl, out, monkeypatch
):
    def spy_parquet(writer, path, write=DataFrameWriter.parquet, **options):
        writes.append(
            (
                path,
                writer._df.columns,
                writer._df._jdf.queryExecution().optimizedPlan().toString(),
            )
        )
        write(writer, path, **options)

    writes = []
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    pairs = split_versions(spark, str(crawl), out)
    (staging_path,) = (path for path, _, plan in writes if "from_json(" in plan)
    assert ["folder", "pair_id"] not in [columns for _, columns, _ in writes]
    assert not HadoopFileSystem(spark).exists(staging_path)
    assert sorted(pairs.groupBy("split").count().collect()) == [
        ("test", 3),
        ("train", 47),
    ]


def test_reload_reads_only_changed_files_without_listing_shards_on_driver(
    spark, crawl, out, monkeypatch, request
):
    def load_manifest():
        manifest = build_manifest(list_files(spark, str(crawl)))
        return {row.path.rpartition("/")[2]: row.content for row in manifest.collect()}

    def spy_glob(fs, pattern, glob=HadoopFileSystem.glob):
        listed_paths.extend(matches := glob(fs, pattern))
        return matches

    listed_paths = []
    monkeypatch.setattr(HadoopFileSystem, "glob", spy_glob)
    spark.conf.set(MANIFEST_DIR_CONF, out)
    request.addfinalizer(lambda: spark.conf.unset(MANIFEST_DIR_CONF))
    first = load_manifest()
    original_stat = (crawl / SHARD_NAME).stat()
    shutil.copy(crawl / SHARD_NAME, crawl / "late_shard_00000.parquet")
    write_shard(crawl / "news_shard_00000.parquet", [shard_row(99)])
    # Corrupt the shard but preserve its size and mtime, to verify that it is not read again.
    (crawl / SHARD_NAME).write_bytes(bytes(original_stat.st_size))
    os.utime(
        crawl / SHARD_NAME, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
    )
    second = load_manifest()
    assert second.pop("late_shard_00000.parquet") == first[SHARD_NAME]
    assert [name for name in first if first[name] != second[name]] == [
        "news_shard_00000.parquet"
    ]
    assert not [path for path in listed_paths if "_shard_" in path]

    os.utime(crawl / SHARD_NAME, (0, 0))
    with pytest.raises(Exception, match=f"{SHARD_NAME} cannot be read as a shard"):
        load_manifest()


@pytest.fixture
def backlog(spark, tmp_path, monkeypatch):
    """Yield a directory of 12 single-row shards, with two shuffle partitions and a target of three shards per task."""
    shards = [
        write_shard(tmp_path / "inbox" / f"{i}.parquet", [shard_row(i)])
        for i in range(12)
    ]
    monkeypatch.setattr(
        task_files, "BYTES_PER_TASK", 3 * max(map(os.path.getsize, shards))
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    yield str(tmp_path / "inbox")
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_rename_is_idempotent_and_raises_on_missing_file(spark, tmp_path):
    (tmp_path / "part").write_text("rows")
    renames_df = spark.sql(
        f"SELECT 'file:{tmp_path}/part' AS path, 'file:{tmp_path}/shard' AS target"
    )
    for _ in range(2):
        rename_files(renames_df)
    assert [path.name for path in tmp_path.iterdir()] == ["shard"]
    with pytest.raises(Exception, match="FileNotFoundError"):
        rename_files(renames_df.withColumn("target", concat("target", lit("-2"))))
