"""Build a manifest of a dataset's files, listing them and reading their metadata on the executors.

Metadata is cached by path, size and modification time, so each file is inspected only once.
Set ``spark.trajkit.manifest.dir`` to persist the cache across runs; otherwise it is discarded when the process exits.
"""

import logging
import re
import threading
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, split, substring_index, when

from trajkit.functions.keys import UNREADABLE_NAME_PATTERN
from trajkit.sources.files import HadoopFileSystem
from trajkit.sources.keyed_table import KeyedTable
from trajkit.sources.scratch import materialize, get_named_scratch_path
from trajkit.sources.shard_files import FILES, PIECES, described
from trajkit.sources.tables import create_small_dataframe
from trajkit.sources.task_files import (
    repartition_files,
    list_entries,
    get_file_info,
    flat_map_files,
)

log = logging.getLogger(__name__)

SHARD_SUFFIX = ".parquet"
MANIFEST_DIR_CONF = "spark.trajkit.manifest.dir"

_FILE_KEY = ["path", "size", "modified"]
_ENTRY_SCHEMA = f"{FILES}, is_skipped boolean"
_MIN_BYTES_PER_TASK = 8 * 2**20
_write_lock = threading.Lock()


class SkippedShardError(ValueError):
    """Raised when a strict load encounters a shard that Spark cannot open."""


def _list_shard_files(shard: dict) -> Iterator[dict]:
    if shard["size"] is not None or shard["is_skipped"]:
        yield shard
        return
    for part in list_entries(shard["path"], recursive=True):
        if part["size"] and not re.search(r"(^|/)[_.]", part["name"]):
            yield part | {"is_skipped": False}


def list_files(
    spark: SparkSession, location: str, source: str | None = None, strict: bool = False
) -> DataFrame:
    """List the files of the shards directly under ``location`` whose names start with ``source``.

    The result has the ``FILES`` schema, and no file is opened. ``location`` may be a glob covering several directories,
    or the path of a single shard. Only the glob matches pass through the driver. Shards whose names Spark cannot read
    are skipped with a warning, or raise ``SkippedShardError`` if ``strict`` is set.
    """

    def list_shards(match: dict) -> Iterator[dict]:
        for entry in (
            [get_file_info(match["path"])]
            if location.endswith(SHARD_SUFFIX)
            else list_entries(match["path"])
        ):
            if entry["name"].startswith(source or "") and entry["name"].endswith(
                SHARD_SUFFIX
            ):
                yield entry | {
                    "is_skipped": bool(
                        re.search(UNREADABLE_NAME_PATTERN, entry["name"])
                    )
                }

    matches = [{"path": path} for path in HadoopFileSystem(spark).glob(location)]
    paths_df = repartition_files(
        create_small_dataframe(spark, matches, "path string"), len(matches)
    )
    files = materialize(flat_map_files(paths_df, list_shards, _ENTRY_SCHEMA))
    summary_exprs = (
        "count_if(size IS NULL)",
        "count_if(is_skipped)",
        "min(path) FILTER (WHERE is_skipped)",
    )
    num_dirs, num_skipped, example_path = files.selectExpr(*summary_exprs).first()
    if num_skipped and strict:
        raise SkippedShardError(
            f"Spark cannot read the names of {num_skipped} shards, such as {example_path}."
        )
    if num_skipped:
        log.warning(
            "Passing over %d shards whose names Spark cannot read, such as %s.",
            num_skipped,
            example_path,
        )
    if num_dirs:
        files = materialize(
            flat_map_files(repartition_files(files), _list_shard_files, _ENTRY_SCHEMA)
        )
    return files.filter(~col("is_skipped")).select(*_FILE_KEY)


def with_shard_names(files: DataFrame) -> DataFrame:
    """Add ``shard_folder`` and ``shard_name``. Part files in a ``*.parquet`` directory use that directory's name."""
    file_path, part_path = (substring_index("path", "/", -depth) for depth in (2, 3))
    segments = split(
        when(file_path.contains(f"{SHARD_SUFFIX}/"), part_path).otherwise(file_path),
        "/",
    )
    return files.withColumns({"shard_folder": segments[0], "shard_name": segments[1]})


def build_manifest(files: DataFrame) -> DataFrame:
    """Return the split metadata (``PIECES`` schema) of the listed files, opening only new or modified files."""
    spark = files.sparkSession
    root = spark.conf.get(MANIFEST_DIR_CONF, None) or get_named_scratch_path(
        spark, "manifest"
    )
    cache = KeyedTable(
        spark, root, PIECES, [*_FILE_KEY, "first_row"], lambda df: df.distinct()
    )
    new_files = files.select(*_FILE_KEY).join(cache.read(), _FILE_KEY, "anti")
    if num_tasks := new_files.select(
        F.sum(floor(col("size") / _MIN_BYTES_PER_TASK) + 1)
    ).first()[0]:
        with _write_lock:
            cache.merge(described(repartition_files(new_files, num_tasks), num_tasks))
    return materialize(cache.read(lambda df: df.join(files, _FILE_KEY, "semi")))
