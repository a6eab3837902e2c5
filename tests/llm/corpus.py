"""Helpers for building small corpora and reading the provided tables. All texts in this module are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.helpers import get_env_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  ÄÖ äö\N{NO-BREAK SPACE}x \x1c\x85 \N{EM SPACE} 😀e\N{COMBINING ACUTE ACCENT} 漢字\x00  end \n",
    "it's  don't ,.'s 12.5!? a.b <|endoftext|> <s> </s> \N{LOWER ONE EIGHTH BLOCK}x;\r\n\n\n   y",
    "x" * 5000,
]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = [
    "count",
    "fingerprint",
    "component_id",
    "spans",
    "doc",
    "cut",
    "row",
    "given",
    "score",
    "grade",
    "a.b",
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark, rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    """Build a multi-partition DataFrame of documents that also has the ``CONFLICTING_COLUMNS``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=num_words)
    )


def tokenize_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components |= dict.fromkeys(components[right], components[left])
    return {node: min(component) for node, component in components.items()}


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_tokenizer_path(name: str) -> Path:
    return get_env_dir("TOKENIZER_DIR") / name


def run_corpus_sql(query: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name in ("documents", "embeddings", "pages"):
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        for table_name, table in tables.items():
            conn.register(table_name, table)
        return pa.table(conn.sql(query))
