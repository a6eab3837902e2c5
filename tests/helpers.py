"""Helpers for building small test inputs and comparing results."""

import json
import math
import os
import re
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from trajkit.sources.schemas import TABLE_SCHEMAS

BASE_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)


def get_env_dir(env_var: str) -> Path:
    if env_var not in os.environ:
        pytest.fail(
            f"Set the environment variable {env_var}; the README says what its folder holds.",
            pytrace=False,
        )
    return Path(os.environ[env_var])


def collect_shuffle_metrics(df: DataFrame, metric: str) -> list[int]:
    """Execute the DataFrame and return the given metric for each shuffle, starting with the last shuffle."""

    def find_exchanges(node) -> list:
        if node.nodeName().endswith("QueryStage"):
            return find_exchanges(node.plan())
        child_exchanges = [
            exchange
            for i in range(node.children().size())
            for exchange in find_exchanges(node.children().apply(i))
        ]
        return (
            [node, *child_exchanges]
            if node.nodeName() == "Exchange"
            else child_exchanges
        )

    df.collect()
    plan = df._jdf.queryExecution().executedPlan().executedPlan()
    return [
        exchange.metrics().apply(metric).value() for exchange in find_exchanges(plan)
    ]


def timestamp_at(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


def chat(*contents: str | None, first: str = "user") -> list[dict]:
    """Build a conversation whose turns alternate between the user and the assistant."""
    roles = ("user", "assistant") if first == "user" else ("assistant", "user")
    return [
        {"role": roles[i % 2], "content": content} for i, content in enumerate(contents)
    ]


def shard_row(pair_id: int, **changes) -> dict:
    """Build a valid ingested row with a synthetic conversation. List values in ``changes`` are serialized as JSON."""
    row = {
        "pair_id": pair_id,
        "folder": "v0",
        "file_name": "forum_shard_00000.parquet",
        "row_index": pair_id,
        "prompt": chat(f"question {pair_id}"),
        "chosen": chat(f"question {pair_id}", "a good answer"),
        "rejected": chat(f"question {pair_id}", "a bad answer"),
        "score_delta": 1.0,
        **changes,
    }
    return {
        name: json.dumps(value) if isinstance(value, list) else value
        for name, value in row.items()
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's declared schema. Missing columns are filled with nulls."""
    ddl = (
        TABLE_SCHEMAS[table_name]
        .replace("array<struct<", "struct(")
        .replace(">>", ")[]")
        .replace(":", " ")
    )
    ddl = re.sub(r"array<(\w+)>", r"\1[]", ddl).replace(" timestamp", " timestamptz")
    with duckdb.connect() as conn:
        conn.execute(f"CREATE TABLE layout ({ddl})")
        return pa.Table.from_pylist(rows, pa.table(conn.sql("FROM layout")).schema)


def write_rows(
    path: Path, table_name: str, rows: list[dict], columns: list[str] | None = None
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    table = make_arrow_table(table_name, rows)
    pq.write_table(table.select(columns or table.column_names), path)
    return str(path)


def write_shard(path: Path, rows: list[dict]) -> str:
    """Write a shard in the crawler's raw output format, without lineage columns."""
    return write_rows(
        path, "shard_rows", rows, ["prompt", "chosen", "rejected", "score_delta"]
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every declared table to ``folder``. Tables that are not provided are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def make_df(spark, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(conn.sql(query))


def records(data: DataFrame | pa.Table) -> list[dict]:
    return (data if isinstance(data, pa.Table) else data.toArrow()).to_pylist()


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if value.tzinfo
            else value
        )
    return value


def _values_equal(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns and rows, ignoring row order.

    The non-float columns are used as the sort key, so they must uniquely identify each row.
    """
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    sort_key_indices = [
        i for i, field in enumerate(actual.schema) if "double" not in str(field.type)
    ]

    def to_sorted_rows(table: pa.Table) -> list[list]:
        rows = [
            [_normalize_value(value) for value in row.values()]
            for row in table.to_pylist()
        ]
        return sorted(rows, key=lambda row: [repr(row[i]) for i in sort_key_indices])

    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows
