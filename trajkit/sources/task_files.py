"""List, write and rename files on the executors, so that large file counts do not bottleneck the driver.

Tasks access storage through pyarrow, which supports local and shared disks, HDFS, S3, GCS and Azure.
"""

import math
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BYTES_PER_TASK = 32 * 2**20

# Maps Hadoop URI schemes to their pyarrow equivalents.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_FILES_PER_BATCH = 10_000

_filesystem_cache: dict[str, tuple[FileSystem, str]] = {}


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a pyarrow file system and the path within it."""
    scheme, host, uri_path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(/.*)", path, re.DOTALL
    ).groups("")
    if (
        base_uri := f"{_SCHEMES.get(scheme, scheme)}://{host}/"
    ) not in _filesystem_cache:
        _filesystem_cache[base_uri] = FileSystem.from_uri(base_uri)
    fs, root = _filesystem_cache[base_uri]
    return fs, root.rstrip("/") + uri_path


def list_entries(folder: str, recursive: bool = False) -> Iterator[dict]:
    """Yield the relative ``name``, ``path``, ``size`` (None for directories) and ``modified`` time of each entry."""
    fs, fs_path = resolve_filesystem(folder)
    if fs.get_file_info(fs_path).type == FileType.Directory:
        for entry in fs.get_file_info(FileSelector(fs_path, recursive=recursive)):
            name = entry.path.removeprefix(fs_path).lstrip("/")
            yield {
                "name": name,
                "path": f"{folder}/{name}",
                "size": entry.size,
                "modified": entry.mtime_ns,
            }


def get_file_info(path: str) -> dict:
    fs, fs_path = resolve_filesystem(path)
    entry = fs.get_file_info(fs_path)
    return {
        "name": entry.base_name,
        "path": path,
        "size": entry.size,
        "modified": entry.mtime_ns,
    }


def _get_default_parallelism(spark: SparkSession) -> int:
    sc = spark.sparkContext
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A cluster may still scale up, but local mode gains nothing from more tasks than cores.
    return (
        min(shuffle_partitions, sc.defaultParallelism)
        if sc.master.partition("[")[0] == "local"
        else shuffle_partitions
    )


def get_target_batch_bytes(spark: SparkSession) -> int:
    """Return the batch size in bytes that gives each task ``BYTES_PER_TASK`` at the session's parallelism."""
    return _get_default_parallelism(spark) * BYTES_PER_TASK


def repartition_files(
    files: DataFrame, max_partitions: int | None = None, size: int = 0
) -> DataFrame:
    """Repartition a file listing across all tasks, capped at ``max_partitions``.

    The rows are small, but each represents a whole file's worth of work. If ``size`` bytes will be read from the
    files, use at least one partition per ``BYTES_PER_TASK``, subject to the same cap.
    """
    num_partitions = max(
        _get_default_parallelism(files.sparkSession), math.ceil(size / BYTES_PER_TASK)
    )
    return files.repartition(
        num_partitions
        if max_partitions is None
        else max(1, min(num_partitions, max_partitions))
    )


def flat_map_files(
    files: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each row of a batch or streaming file listing and flatten the results."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            row for batch in batches for file in batch.to_pylist() for row in func(file)
        )
        while rows := list(islice(results, _FILES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.mapInArrow(map_batches, schema)


def write_atomically(path: str, content: bytes, staging_dir: str) -> None:
    """Write a file in ``staging_dir`` and rename it to ``path``, so failed or retried tasks leave no partial file."""
    (fs, temp_path), (_, target) = resolve_filesystem(
        f"{staging_dir}/{uuid.uuid4().hex}"
    ), resolve_filesystem(path)
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.create_dir(posixpath.dirname(target))
    fs.move(temp_path, target)


def rename_files(moves: DataFrame) -> None:
    """Move each ``path`` to its ``target``, whose parent directory must exist. Idempotent under task retries."""

    def rename(move: dict) -> list[dict]:
        (fs, source), (_, target) = resolve_filesystem(
            move["path"]
        ), resolve_filesystem(move["target"])
        try:
            fs.move(source, target)
        except FileNotFoundError:
            if not fs.get_file_info(target).is_file:
                raise
        return []

    flat_map_files(repartition_files(moves), rename, "path string").count()
