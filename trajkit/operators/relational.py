"""Relational helpers shared by the other operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, max_by, pmod, struct

_MERGE_BUCKETS = 256


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values instead of recomputing them.

    After a plain ``withColumns``, Spark inlines the expression into every filter that references it. A generator
    prevents this, while filters on the other columns are still pushed down to the scan.
    """
    return rows.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def explode_columns(**columns: Sequence) -> Column:
    """Return a generator expression that zips equal-length sequences of columns or literals into one row per position."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in zip(columns, values)))
        for values in zip(*columns.values(), strict=True)
    )
    return inline(array(*structs))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` with an explicit count, so AQE does not coalesce small but compute-heavy partitions."""
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order`` per key. Partial aggregation reduces hot keys before the shuffle."""
    payload = struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(max_by(payload, struct(*order)).alias("row"))
        .select(*keys, "row.*")
    )


def tree_reduce_by_key(
    partials: DataFrame, key: str, merge_fn: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Merge large partial results into one row per key in two stages, so no single task receives them all."""
    return (
        partials.withColumn("_lot", pmod(F.hash(*partials.columns), _MERGE_BUCKETS))
        .groupBy(key, "_lot")
        .applyInArrow(merge_fn, partials.schema)
        .groupBy(key)
        .applyInArrow(merge_fn, partials.schema)
    )


def collect_in_pages(rows: DataFrame, key: str, page_size: int) -> Iterator[list]:
    """Collect a settings or model table ``page_size`` rows at a time, using keyset pagination on its unique ``key``."""
    page = rows.orderBy(key).take(page_size)
    while page:
        yield page
        page = (
            rows.filter(col(key) > page[-1][key]).orderBy(key).take(page_size)
            if len(page) == page_size
            else []
        )
