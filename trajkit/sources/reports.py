"""Read and write a directory tree of JSON reports, one document per file.

Report paths come from user-supplied run options. Path segments that would escape the root directory, or that
Spark could not read back, are percent-encoded on write and decoded on read.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    lit,
    regexp_replace,
    replace,
    substr,
    xxhash64,
)

from trajkit.functions.keys import percent_decode
from trajkit.sources.files import HadoopFileSystem, glob_escape
from trajkit.sources.task_files import (
    repartition_files,
    flat_map_files,
    write_atomically,
)

_UNSAFE_PATH_PATTERN = r"^[._]|[:\\\x00-\x1f]|%(?=-|[0-9a-fA-F]{2})"
_EMPTY_SEGMENT_PLACEHOLDER = "%-"


def normalize_path(path: Column) -> Column:
    """Remove ``.`` segments and collapse repeated slashes."""
    return regexp_replace(regexp_replace(path, "/+", "/"), r"(?<![^/])\./", "")


def _encode_report_path(report_path: str, ascii_only: bool) -> str:
    pattern = (
        rf"{_UNSAFE_PATH_PATTERN}|[^\x00-\x7f]" if ascii_only else _UNSAFE_PATH_PATTERN
    )
    parts = (
        re.sub(pattern, lambda match: "%" + match[0].encode().hex("%"), part)
        for part in report_path.split("/")
    )
    return "/".join(part or _EMPTY_SEGMENT_PLACEHOLDER for part in parts)


def write_report_tree(reports: DataFrame, root: str) -> None:
    """Write each ``body`` as a UTF-8 file at its ``report_path`` under ``root``, atomically replacing existing files.

    Each task stages its own reports and renames them into place, so no paths or bodies are collected to the driver.
    """
    fs = HadoopFileSystem(reports.sparkSession)
    qualified_root = fs.qualified(root)
    ascii_only = not fs.spells_any_name(root)
    with fs.staging(qualified_root) as staging_dir:

        def write_report(report: dict) -> list[dict]:
            encoded_path = _encode_report_path(report["report_path"], ascii_only)
            write_atomically(
                f"{qualified_root}/{encoded_path}",
                f"{report['body']}\n".encode(),
                staging_dir,
            )
            return []

        flat_map_files(
            repartition_files(reports.select("report_path", "body")),
            write_report,
            "path string",
        ).count()


def read_report_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read every ``.json`` file under ``root`` as an ``eval_reports`` row, with its path relative to ``root``."""
    documents = spark.read.text(
        glob_escape(root),
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter="*.json",
    )
    prefix = lit(HadoopFileSystem(spark).qualified(root) + "/")
    encoded_path = substr(
        percent_decode(col("_metadata.file_path")), length(prefix) + 1
    )
    escaped_path = regexp_replace(
        replace(encoded_path, lit(_EMPTY_SEGMENT_PLACEHOLDER)),
        "%(?![0-9a-fA-F]{2})",
        "%25",
    )
    written_at = col("_metadata.file_modification_time")
    return documents.select(
        xxhash64(encoded_path, written_at).alias("report_id"),
        percent_decode(escaped_path).alias("report_path"),
        col("value").alias("body"),
        written_at.alias("written_at"),
    )
