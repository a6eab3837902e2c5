"""Parse raw shard rows into typed pairs and quarantine the invalid rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, when

from trajkit.functions.keys import extract_source
from trajkit.functions.numeric import exceeds
from trajkit.functions.turn_json import (
    invalid_reason,
    is_turn_list,
    parse_envelope,
    extract_turns,
)
from trajkit.operators.relational import with_columns_evaluated_once
from trajkit.sources.schemas import TURN_LIST_COLUMNS

ORIGIN_COLUMNS = ("pair_id", "folder", "file_name", "row_index")
OUTCOMES = ("invalid", "kept", "dropped")


class InvalidRowError(ValueError):
    """Raised when a strict load encounters an invalid row."""


def validate_rows(rows: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Parse shard rows once and validate them. Supports batch and streaming DataFrames.

    Adds ``source``, a typed ``<list>_turns`` for each turn list, ``bad_column`` (the first invalid column,
    if any) and ``outcome``: 'invalid', 'kept' if ``score_delta`` exceeds the threshold, else 'dropped'.
    """
    parsed = with_columns_evaluated_once(
        rows, **{f"_{name}": parse_envelope(name) for name in TURN_LIST_COLUMNS}
    )
    bad_column = coalesce(
        *(when(~is_turn_list(name, f"_{name}"), name) for name in TURN_LIST_COLUMNS),
        when(col("score_delta").isNull(), "score_delta"),
    )
    outcome = (
        when(col("bad_column").isNotNull(), "invalid")
        .when(exceeds(col("score_delta"), threshold), "kept")
        .otherwise("dropped")
    )
    return parsed.select(
        *rows.columns,
        extract_source(col("file_name")).alias("source"),
        *(
            extract_turns(f"_{name}").alias(f"{name}_turns")
            for name in TURN_LIST_COLUMNS
        ),
        bad_column.alias("bad_column"),
    ).withColumn("outcome", outcome)


def prune_unused_text(validated: DataFrame) -> DataFrame:
    """Halve the storage size by retaining raw text only for 'invalid' rows and typed turns only for 'kept' rows."""
    raw_cols = {
        name: when(col("outcome") == "invalid", col(name)) for name in TURN_LIST_COLUMNS
    }
    typed_cols = {
        f"{name}_turns": when(col("outcome") == "kept", col(f"{name}_turns"))
        for name in TURN_LIST_COLUMNS
    }
    return validated.withColumns(raw_cols | typed_cols)


def select_pair_columns(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Project validated rows to the pair table schema, followed by any ``extra_cols``."""
    turn_cols = (col(f"{name}_turns").alias(name) for name in TURN_LIST_COLUMNS)
    return validated.select(
        *ORIGIN_COLUMNS, "source", *turn_cols, "score_delta", *extra_cols
    )


def parse_valid_pairs(rows: DataFrame) -> DataFrame:
    """Return the valid shard rows as typed pairs, regardless of score."""
    return select_pair_columns(validate_rows(rows).filter(col("bad_column").isNull()))


def parse_pairs_above_threshold(rows: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Return the valid pairs with ``score_delta`` strictly above the threshold. Filters before parsing."""
    return parse_valid_pairs(rows.filter(exceeds(col("score_delta"), threshold)))


def select_invalid_rows(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the rows that failed validation, with their raw values, the ``reason`` and any ``extra_cols``."""
    bad_text = coalesce(
        *(when(col("bad_column") == name, col(name)) for name in TURN_LIST_COLUMNS)
    )
    return (
        validated.filter(col("bad_column").isNotNull())
        .withColumn("bad_text", bad_text)
        .withColumn("reason", invalid_reason("bad_text"))
        .select(
            *ORIGIN_COLUMNS,
            *TURN_LIST_COLUMNS,
            "score_delta",
            "crawled_at",
            "source",
            "bad_column",
            "reason",
            *extra_cols,
        )
    )


def require_no_invalid_rows(quarantine: DataFrame) -> None:
    """Raise ``InvalidRowError`` for the first quarantined row in file order, if there is one."""
    errors = quarantine.select(
        "folder", "file_name", "row_index", "bad_column", "reason"
    )
    first_error = errors.orderBy("folder", "file_name", "row_index").first()
    if first_error:
        raise InvalidRowError(
            f"Row {first_error.row_index} of {first_error.folder}/{first_error.file_name} cannot be read: "
            f"{first_error.reason} in {first_error.bad_column}."
        )


def count_outcomes(validated: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count the total, invalid, kept and dropped rows per group."""
    counts = (
        count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    )
    return validated.groupBy(*group_cols).agg(count("*").alias("total_rows"), *counts)
