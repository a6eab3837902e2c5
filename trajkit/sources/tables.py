"""Read and write the Parquet tables that hold ingested shard rows, configurations and logs."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trajkit.sources.files import HadoopFileSystem
from trajkit.sources.schemas import TABLE_SCHEMAS

INBOX_READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}


@dataclass(frozen=True)
class Tables:
    """A directory of ``<name>.parquet`` tables; ``tables["generations"]`` reads one with its declared schema."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @staticmethod
    def columns(name: str) -> list[str]:
        return StructType.fromDDL(TABLE_SCHEMAS[name]).names

    @staticmethod
    def as_declared(name: str, rows: DataFrame) -> DataFrame:
        """Select and cast columns to match the named table's schema."""
        return rows.to(StructType.fromDDL(TABLE_SCHEMAS[name]))

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def of_run(self, name: str, run_id: int | None) -> DataFrame:
        """Read a table filtered to one run, or unfiltered if ``run_id`` is None."""
        return (
            self[name] if run_id is None else self[name].where(col("run_id") == run_id)
        )


def read_parquet(
    spark: SparkSession, schema: str, paths: Sequence[str], **options
) -> DataFrame:
    """Read the given Parquet paths, returning an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).options(**options).parquet(*paths)
        if paths
        else create_small_dataframe(spark, [], schema)
    )


def stream_table(
    spark: SparkSession,
    name: str,
    input_dir: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table with its declared schema from Parquet files arriving anywhere under ``input_dir``."""
    return stream_files(spark, TABLE_SCHEMAS[name], input_dir, max_files_per_batch)


def stream_files(
    spark: SparkSession,
    schema: str,
    input_dir: str,
    max_files_per_batch: int | None = None,
    file_format: str = "parquet",
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files under ``input_dir``.

    Spark accepts only one batch size limit, so ``max_files_per_batch`` takes precedence over ``max_bytes_per_batch``.
    """
    reader = spark.readStream.schema(schema).options(**INBOX_READ_OPTIONS)
    # By default Spark ignores files over a week older than the newest one, but late files must always be processed.
    reader = reader.option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    elif max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.load(input_dir, file_format)


def save_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write the rows to ``path``, replacing any previous output, and return a DataFrame that reads them back."""
    rows.write.parquet(
        HadoopFileSystem(rows.sparkSession).vacate(path), partitionBy=partition_by
    )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def save_with_metadata(rows: DataFrame, directory: str, metadata: dict) -> None:
    """Save a table together with the metadata needed to use it."""
    fs = HadoopFileSystem(rows.sparkSession)
    # Move the old metadata away first and write the new one last, so it is never paired with another run's table.
    metadata_path = fs.vacate(f"{directory}/description.json")
    save_table(rows, f"{directory}/table")
    fs.write_json(metadata_path, metadata)


def load_with_metadata(
    spark: SparkSession, directory: str, schema: str
) -> tuple[DataFrame, dict]:
    metadata = HadoopFileSystem(spark).read_json(f"{directory}/description.json")
    return spark.read.schema(schema).parquet(f"{directory}/table"), metadata


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )
