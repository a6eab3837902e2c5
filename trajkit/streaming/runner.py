"""Shared helpers for starting streaming queries and publishing their metrics."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trajkit.operators.relational import latest
from trajkit.sources.keyed_table import KeyedTable

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    writer: DataStreamWriter, out_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``<out_dir>/progress`` and resumes from there on restart.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query runs until stopped. Otherwise, it processes
    all available data and terminates.
    """
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{out_dir}/progress").start()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store instead of the on-heap default for queries started in this context.

    Settings already configured on the session take precedence.
    """
    unset_conf_keys = [
        conf_key
        for conf_key in _ROCKSDB_STATE_STORE_CONF
        if spark.conf.get(conf_key, None) is None
    ]
    for conf_key in unset_conf_keys:
        spark.conf.set(conf_key, _ROCKSDB_STATE_STORE_CONF[conf_key])
    try:
        yield
    finally:
        for conf_key in unset_conf_keys:
            spark.conf.unset(conf_key)


def create_counter_table(
    spark: SparkSession, root: str, keys: dict[str, str], count_columns: Sequence[str]
) -> KeyedTable:
    """Create a persistent table that sums ``count_columns`` per key. ``keys`` maps key column names to SQL types."""
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in (keys | dict.fromkeys(count_columns, "bigint")).items()
    )
    sum_exprs = [F.sum(name).alias(name) for name in count_columns]
    return KeyedTable(
        spark, root, schema, list(keys), lambda df: df.groupBy(*keys).agg(*sum_exprs)
    )


class MetricsTable:
    """A small persistent table that upserts metrics by key, keeping the row from the latest batch."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str, keys: Sequence[str]
    ):
        keep_latest = partial(latest, keys=keys, order=["batch_id"])
        self._table = KeyedTable(
            spark, root, f"{schema}, batch_id bigint", keys, keep_latest
        )

    def publish(self, metrics_df: DataFrame, batch_id: int) -> None:
        self._table.merge(metrics_df.withColumn("batch_id", lit(batch_id).cast("long")))

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")
