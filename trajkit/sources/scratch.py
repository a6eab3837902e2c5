"""Scratch storage for intermediate results that must survive executor loss."""

import atexit
import functools
import tempfile
import threading
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trajkit.sources.files import HadoopFileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_lock = threading.Lock()
_process_scratch_dirs: dict[str, tuple[HadoopFileSystem, str]] = {}
_materialized_tables: weakref.WeakKeyDictionary[
    DataFrame, tuple[HadoopFileSystem, str]
] = weakref.WeakKeyDictionary()


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode. It is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="trajkit-", ignore_cleanup_errors=True)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return _get_local_temp_dir().name
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor of the cluster can reach."
    )


def _get_process_scratch_dir(spark: SparkSession) -> tuple[HadoopFileSystem, str]:
    root = _get_scratch_root(spark)
    with _lock:
        if root not in _process_scratch_dirs:
            fs = HadoopFileSystem(spark)
            _process_scratch_dirs[root] = fs, fs.claim(
                f"{root}/trajkit-{uuid.uuid4().hex}"
            )
        return _process_scratch_dirs[root]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this process's subdirectory of the shared checkpoint directory."""
    return f"{_get_process_scratch_dir(spark)[1]}/{prefix}-{uuid.uuid4().hex}"


def get_named_scratch_path(spark: SparkSession, name: str) -> str:
    """Return the scratch path for ``name``, which is stable until this process's scratch space is cleared."""
    return f"{_get_process_scratch_dir(spark)[1]}/{name}"


@atexit.register
def clear_scratch() -> None:
    """Delete this process's scratch directories. DataFrames backed by them can no longer be read."""
    with _lock:
        while _process_scratch_dirs:
            fs, scratch_dir = _process_scratch_dirs.popitem()[1]
            fs.release(scratch_dir)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the rows to a scratch Parquet table and return a DataFrame that reads from it.

    Unlike a cache or an RDD checkpoint, the table supports column pruning and gives the query planner
    accurate size statistics.
    """
    spark = rows.sparkSession
    fs = _get_process_scratch_dir(spark)[0]
    path = fs.claim(new_scratch_path(spark, "table"))
    rows.write.parquet(path, mode="append", compression=compression)
    table = spark.read.schema(rows.schema).parquet(path)
    _materialized_tables[table] = fs, path
    return table


def release_materialized(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``, so that iterative jobs do not accumulate intermediate state."""
    for table in tables:
        fs, path = _materialized_tables.pop(table)
        fs.release(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the rows for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
