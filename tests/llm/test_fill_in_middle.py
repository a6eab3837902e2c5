"""Test the fill-in-the-middle (FIM) transform against a list-slicing reference. All texts are synthetic."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, lit

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    random_text,
)
from trajkit.llm import queries, queries_sql
from trajkit.llm.fill_in_middle import (
    LINE_PATTERN,
    WORD_PATTERN,
    Sentinels,
    fill_in_middle,
    restore_original_text,
)
from trajkit.llm.skip_list import SkipList


def reference_fill_in_middle(
    doc_id: int | None, text: str | None, unit: str | None
) -> tuple:
    text = text or ""
    units = re.findall(f"{unit}|.", text, re.DOTALL) if unit else list(text)
    hash_values = np.frombuffer(
        hashlib.sha256(f"1:{doc_id}".encode()).digest(), ">u4"
    ).tolist()
    if (
        doc_id is None
        or not text
        or re.search("<[PSM]>", text)
        or hash_values[2] % 100 >= 90
    ):
        return doc_id, text, len(units), "plain", None, None
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if hash_values[3] % 100 < 20
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return doc_id, f"{context}<M>{middle}", len(units), form, len(prefix), len(middle)


@settings(deadline=None, max_examples=60)
@given(st.sampled_from([0, 1, 16, 17, 300, 5000]), st.integers(0, 1000))
def test_skip_list_seek_returns_exact_offsets_for_every_rank(size, seed):
    code_points, n_bytes = np.random.default_rng(seed).integers(
        1, 250, (2, size), np.uint8
    )
    offsets = SkipList.build(code_points, n_bytes, seed).seek(np.arange(size + 1))
    assert [values.tolist() for values in offsets] == [
        [0, *np.cumsum(widths).tolist()] for widths in (code_points, n_bytes)
    ]


def test_skip_list_levels_shrink_and_span_entire_text():
    levels = SkipList.build(np.full(100_000, 2), np.full(100_000, 5)).lanes
    assert len(levels) >= 4 and all(
        len(upper) < len(lower) / 2 for lower, upper in zip(levels, levels[1:])
    )
    assert {tuple(widths.sum() for widths in level.widths) for level in levels} == {
        (100_000, 200_000, 500_000)
    }


@pytest.mark.parametrize("unit", [None, WORD_PATTERN, LINE_PATTERN])
def test_matches_reference_and_round_trips(spark, unit):
    texts = [
        *EDGE_CASE_TEXTS,
        "has <M> in it",
        "<<S<P S>M>>",
        "é",
        "two\nlines\n\n",
        random_text(1, 50),
    ]
    rows = [(i - 100, texts[i % len(texts)]) for i in range(400)]
    rows += [(None, "no id"), rows[3], (2**63 - 1, "漢 😀\n" * 400_000)]
    docs = documents(spark, rows).withColumn("original", coalesce("text", lit("")))
    result = fill_in_middle(docs.withColumn("form", lit(0)), unit=unit)
    result = result.withColumn(
        "back", restore_original_text(col("text"), col("form"))
    ).collect()
    actual = [
        (row.doc_id, row.text, row.n, row.form, row.prefix_chars, row.middle_chars)
        for row in result
    ]
    assert Counter(actual) == Counter(
        reference_fill_in_middle(*row, unit) for row in rows
    )
    assert {row.form for row in result} == {"plain", "psm", "spm"} and any(
        row.middle_chars == 0 for row in result
    )
    assert all(row.back == row.original for row in result)
    assert {row[name] for row in result for name in CONFLICTING_COLUMNS} == {"extra"}


def test_custom_sentinels_rates_and_seeds(spark):
    docs = documents(spark, [(doc_id, "a <P> b.*c" * 9) for doc_id in range(40)])
    sentinels = Sentinels("[.]", "(|)", "{}")
    seed1_df, seed2_df = (
        fill_in_middle(docs, 100, 100, sentinels=sentinels, seed=seed)
        for seed in (1, 2)
    )
    restored_df = seed1_df.select(
        "form", restore_original_text(col("text"), col("form"), sentinels)
    ).distinct()
    assert restored_df.collect() == [("spm", "a <P> b.*c" * 9)] and set(
        seed1_df.collect()
    ) != set(seed2_df.collect())


def test_invalid_utf8_does_not_shift_split_points_of_adjacent_rows(spark):
    # The first text is deliberately corrupted.
    docs = spark.sql(
        "SELECT * FROM VALUES (0, string(X'61E280')), (1, 'äöü and more') AS docs(doc_id, text)"
    )
    texts = [row.text for row in fill_in_middle(docs.coalesce(1)).collect()]
    assert texts == [
        reference_fill_in_middle(0, "a\N{REPLACEMENT CHARACTER}", None)[1],
        reference_fill_in_middle(1, "äöü and more", None)[1],
    ]


@pytest.mark.parametrize(
    "marks",
    [("<P>", "<P>", "<M>"), ("", "b", "c"), ("ab", "bc", "d"), ("aa", "b", "c")],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="Sentinels"):
        Sentinels(*marks)


def test_empty_input_returns_no_rows(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []


def test_query_matches_sql(spark, sample_dir):
    expected = run_corpus_sql(queries_sql.FILL_IN_MIDDLE_ROUND_TRIP, sample_dir)
    assert_same_rows(queries.fill_in_middle_round_trip(spark, sample_dir), expected)
