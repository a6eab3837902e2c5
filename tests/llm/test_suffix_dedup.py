"""Test byte-level deduplication against a brute-force, set-based reference. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    random_text,
)
from trajkit.llm import queries, queries_sql
from trajkit.llm.anchors import AnchoredRuns
from trajkit.llm.first_ranks import split_into_chunks, compute_initial_ranks
from trajkit.llm.prefix_doubling import rank_by_prefix_doubling
from trajkit.llm.steps import settle
from trajkit.llm.suffix_dedup import remove_repeated_bytes
from trajkit.llm.words import concat_texts
from trajkit.operators import skew


def reference_suffix_dedup(rows: list[tuple[int, str | None]], length: int) -> dict:
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data) + 2, bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start + 1 : start + length + 1] = True
            seen.add(data[start : start + length])
        spans = np.flatnonzero(np.diff(removed_mask)).reshape(-1, 2).tolist()
        results[doc_id] = (
            len(data),
            removed_mask.sum(),
            spans,
            np.frombuffer(data, np.uint8)[~removed_mask[1:-1]].tobytes(),
        )
    return results


def outcome(row) -> tuple:
    return (
        row.n_bytes,
        row.n_removed,
        [list(span) for span in row.removed_spans],
        row.kept_bytes,
    )


def make_overlapping_texts(seed: int, count: int) -> list[str]:
    """Generate texts that share substrings at arbitrary offsets, including some about 100 bytes long."""
    rng = random.Random(seed)
    texts = [random_text(seed, 400) + " é漢😀" * 5 + random_text(seed + 1, 100)]
    for i in range(count):
        parts = []
        for source in rng.choices(texts, k=4):
            start = rng.randrange(len(source))
            parts += [
                source[start : start + rng.choice([31, 64, 99, 100, 101, 700])],
                random_text(i, rng.randrange(4)),
            ]
        texts.append("".join(parts))
    return texts


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text("ab", max_size=40), max_size=5), st.integers(1, 12))
def test_runs_cover_each_window_once_and_identical_windows_share_anchor(texts, window):
    data, offsets = concat_texts(pa.array(texts, pa.string()))
    runs = AnchoredRuns.of(data, offsets, window, (window + 1) // 2)
    anchors = {}
    covered = []
    for text_index, run_start, count, anchor in zip(
        runs.texts, runs.starts, runs.counts, runs.anchors
    ):
        for start in range(run_start, run_start + count):
            covered.append((text_index, start - offsets[text_index]))
            assert anchors.setdefault(data[start : start + window], anchor) == anchor
    assert covered == [
        (text_index, start)
        for text_index, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    ]


def test_prefix_doubling_returns_only_tied_positions_with_lag_to_first_occurrence(
    spark,
):
    data = bytes(random.Random(3).choices(b"aaaab", k=3000))
    width = 2
    threshold = 23
    chunks = split_into_chunks(data, np.array([0, len(data)]), np.array([1000]), width)
    ranks = compute_initial_ranks(
        settle(spark.createDataFrame(pa.table(chunks))), width
    )
    rows = rank_by_prefix_doubling(ranks, width, threshold).collect()
    lags = [
        (64 * row.cell + bit - 1000, row.lag)
        for row in rows
        for bit in range(64)
        if row.mask >> bit & 1
    ]
    substrings = [
        data[start : start + threshold] for start in range(len(data) - threshold + 1)
    ]
    tied = [
        (start, substring)
        for start, substring in enumerate(substrings)
        if substrings.count(substring) > 1
    ]
    assert 100 < len(tied) < 2900 and sorted(lags) == [
        (start, start - data.find(substring)) for start, substring in tied
    ]


@pytest.mark.parametrize("length", [1, 100])
def test_matches_brute_force_on_overlapping_periodic_long_and_edge_case_texts(
    spark, length
):
    long_text = random_text(7, 30_000)
    texts = [
        *make_overlapping_texts(1, 60),
        *EDGE_CASE_TEXTS,
        "ab" * 200,
        "abc" * 34,
        "x" * 100,
        long_text + long_text[70_000:90_000],
    ]
    rows = list(
        zip(
            random.Random(2).sample(range(-500, 500), len(texts) - 1) + [2**63 - 1],
            texts,
        )
    )
    cleaned = remove_repeated_bytes(
        documents(spark, rows), length, bucket_bytes=2000
    ).collect()
    assert {row.doc_id: outcome(row) for row in cleaned} == reference_suffix_dedup(
        rows, length
    )


def test_salting_hot_keys_from_duplicates_and_boilerplate_preserves_results(
    spark, cluster_like, monkeypatch
):
    for name, value in {
        "HOT_KEY_ROWS": 20,
        "SAMPLED_SHARE": 0.5,
        "MAX_BROADCAST_BYTES": 0,
    }.items():
        monkeypatch.setattr(skew, name, value)
    texts = [random_text(0, 60)] * 100 + [
        f"{random_text(seed, 9)} {random_text(1, 25)} {random_text(-seed, 9)}"
        for seed in range(2, 202)
    ]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    cleaned = remove_repeated_bytes(documents(spark, rows)).collect()
    assert {row.doc_id: outcome(row) for row in cleaned} == reference_suffix_dedup(
        rows, 100
    )


def test_handles_null_ids_duplicate_ids_and_rows_split_characters_and_extra_columns(
    spark,
):
    rows = [
        (None, "0123456789"),
        (5, "0123456789"),
        (5, "0123456789"),
        (6, "0123456789!"),
        (None, "0123456789"),
    ]
    rows += [
        (7, "abcdefgh-one"),
        (7, "two+abcdefgh and more"),
        (8, "stuvwé"),
        (9, "stuvwè"),
        (10, None),
    ]
    rows += [(11, "ABC"), (12, "DEF"), (13, "ABCDEF")]
    cleaned = remove_repeated_bytes(documents(spark, rows), length=6).collect()
    texts = {
        doc_id: [row.text for row in cleaned if row.doc_id == doc_id]
        for doc_id, _ in rows
    }
    assert texts[None] == texts[5] == ["0123456789"] * 2 and texts[6] == ["!"]
    assert sorted(row.n_removed for row in cleaned if row.doc_id == 7) == [0, 8]
    assert (texts[9], texts[10], texts[13]) == (
        ["\N{REPLACEMENT CHARACTER}"],
        [None],
        ["ABCDEF"],
    )
    assert {row[name] for row in cleaned for name in CONFLICTING_COLUMNS} == {"extra"}


def test_handles_empty_input_and_rejects_zero_length(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="length"):
        remove_repeated_bytes(documents(spark, []), length=0)


def test_query_matches_sql(spark, sample_dir):
    expected = run_corpus_sql(queries_sql.SUFFIX_ARRAY_DEDUP, sample_dir)
    assert_same_rows(queries.suffix_array_dedup(spark, sample_dir), expected)
