"""Spark helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trajkit.operators.relational import get_shuffle_partitions
from trajkit.sources.scratch import materialize

ARROW_BATCH_BYTES = 11 * 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower Spark's 64 MB Arrow batch limit unless the session sets its own, since a task holds several copies off-heap."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


def select_id_and_text(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols`` for Arrow processing. Dropping other columns avoids name collisions."""
    limit_arrow_batch_size(docs_df.sparkSession)
    return docs_df.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
    )


def restore_doc_columns(df: DataFrame, **fields: Column) -> DataFrame:
    """Expand the caller's columns, nested in the ``doc`` struct to avoid name collisions, adding or replacing ``fields``."""
    doc = col("doc")
    for name, value in fields.items():
        doc = doc.withField(name, value)
    return df.select(doc.alias("doc")).select("doc.*")


def settle(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory and delete its upstream shuffle files.

    Spark would otherwise keep those files until the next JVM garbage collection, so a long job would accumulate them all.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, compression)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def compute_num_buckets(df: DataFrame, total_size: int, max_bucket_size: int) -> int:
    """Return the smallest multiple of the shuffle partition count that keeps buckets within ``max_bucket_size``."""
    num_partitions = get_shuffle_partitions(df)
    return num_partitions * max(
        1, math.ceil(total_size / max_bucket_size / num_partitions)
    )


def repartition_round_robin(df: DataFrame, group_id_col: str) -> DataFrame:
    """Assign groups numbered from 0 to partitions round-robin. Hash partitioning on so few ids would cause skew."""
    return df.repartitionById(get_shuffle_partitions(df), group_id_col)


def flat_map_rows(
    df: DataFrame, func: Callable[[pa.StructScalar], Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over each row. Intended for DataFrames whose rows hold megabytes of packed arrays."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            yield pa.RecordBatch.from_pylist(list(func(row)), arrow_schema)

    return df.mapInArrow(map_batches, schema)


def flat_map_with_messages(
    df: DataFrame,
    key_col: str,
    messages_df: DataFrame,
    recipient_col: str,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Like ``flat_map_rows``, but also pass ``func`` the messages whose ``recipient_col`` matches the row's ``key_col``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_cogroup(rows: pa.Table, messages: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(func(rows.to_struct_array()[0], messages)), arrow_schema
        )

    return (
        df.groupBy(key_col)
        .cogroup(messages_df.groupBy(recipient_col))
        .applyInArrow(map_cogroup, schema)
    )
