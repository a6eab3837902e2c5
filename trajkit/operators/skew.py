"""Salted and broadcast joins for skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    from_json,
    get,
    length,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from trajkit.operators.relational import get_shuffle_partitions

HOT_KEY_ROWS = 2000
MAX_BROADCAST_BYTES = 64 * 2**20
SAMPLED_SHARE = 0.01

# Only the most frequent keys are salted; any other key has too small a share of the rows to cause a straggler.
_MAX_HOT_KEYS = 256


def fits_broadcast(df: DataFrame, row_bytes: Column) -> bool:
    """Check whether the sum of ``row_bytes`` over ``df`` is within the broadcast limit."""
    return (df.select(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def _estimate_salt_counts(sample: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Estimate the number of salts for each hot key from a sample, keyed by the hash of the join key."""
    key_counts = sample.groupBy(xxhash64(*keys).alias("key")).agg(
        (count("*") / SAMPLED_SHARE).alias("size")
    )
    hot_keys = (
        key_counts.filter(col("size") > HOT_KEY_ROWS)
        .orderBy(desc("size"))
        .take(_MAX_HOT_KEYS)
    )
    max_salts = 2 * get_shuffle_partitions(sample)
    return {
        key_hash: min(math.ceil(2 * num_rows / HOT_KEY_ROWS), max_salts)
        for key_hash, num_rows in hot_keys
    }


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a table with few rows per key (inner, left, semi or anti), salting the hot keys.

    A hot key's rows are salted by the hash of ``salt_cols``, and its table rows are replicated for each salt.
    The sample only determines which keys are salted; the result matches the plain join. If ``df`` is expensive to
    compute, pass a ``sample`` derived from a ``SAMPLED_SHARE`` fraction of its input.
    """
    salts_by_key = _estimate_salt_counts(
        df.sample(SAMPLED_SHARE, seed=0) if sample is None else sample, keys
    )
    if not salts_by_key:
        return df.join(table, list(keys), how)
    hot_hashes, salt_counts = (
        from_json(lit(str(list(values))), "array<bigint>")
        for values in (salts_by_key, salts_by_key.values())
    )
    key_hash = xxhash64(*(col(name).cast(df.schema[name].dataType) for name in keys))
    num_salts = coalesce(
        get(salt_counts, (array_position(hot_hashes, key_hash) - 1).cast("int")), lit(1)
    )
    salted_df = df.withColumn("_salt", pmod(F.hash(*salt_cols), num_salts))
    replicated_table = table.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_table, [*keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str,
    row_bytes: Column,
) -> DataFrame:
    """Broadcast a stored ``table`` if it is small enough, to avoid shuffling ``df``; otherwise use ``salted_join``."""
    if fits_broadcast(table, row_bytes):
        return df.join(broadcast(table), list(keys), how)
    return salted_join(df, table, keys, salt_cols, how)


def join_settings(
    df: DataFrame, settings: DataFrame, key: str, salt_col: str, how: str = "inner"
) -> DataFrame:
    """Join a log to its few runs or configurations, handling skew regardless of the session's broadcast threshold."""
    return broadcast_or_salted_join(
        df,
        settings,
        [key],
        [salt_col],
        how,
        64 + length(to_json(struct(*settings.columns))),
    )
