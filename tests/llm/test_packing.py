import functools
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_input_rows,
    get_tokenizer_path,
    with_conflicting_columns,
)
from trajkit.llm import queries
from trajkit.llm.packing import pack_pieces, build_packed_sequences
from trajkit.llm.patterns import best_fit_decreasing, fit_patterns, plan_packing
from trajkit.llm.token_ids import BatchTokenizer, tokenize_and_chunk

FRAGMENTS = [
    *" \n\t\x1c\x85aZé1.,!'",
    "  ",
    "'s",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "<|endoftext|>",
]


def ids_to_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.PACKING_TOKENIZER)))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, ids_to_bytes(ids[start:end])


def validate_and_count_sequences(packed_rows, capacity):
    """Assert that each sequence is contiguous from offset 0 and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and set(sequence_lengths) == set(
        range(len(sequence_lengths))
    )
    return len(sequence_lengths)


@pytest.fixture(scope="module", params=[queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def tokenizers(request):
    path = get_tokenizer_path(request.param)
    return BatchTokenizer(path.read_bytes()), Tokenizer.from_file(str(path))


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5)
)
@settings(deadline=None, database=None, max_examples=300)
def test_batch_tokenizer_matches_reference_tokenizer(tokenizers, texts):
    batch_tokenizer, reference_tokenizer = tokenizers
    expected = [
        ids_to_bytes(reference_tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert batch_tokenizer.ids(pa.array(texts, pa.string())).to_pylist() == expected


@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=20))
@settings(deadline=None, database=None, max_examples=25)
def test_packing_plan_preserves_piece_counts(counts):
    planned_counts = np.zeros(len(counts) + 1, np.int64)
    for pattern, repeats in plan_packing(np.array([0, *counts])).items():
        assert 0 < sum(pattern) <= len(counts) and repeats > 0
        np.add.at(planned_counts, list(pattern), repeats)
    assert planned_counts[1:].tolist() == counts


@functools.cache
def fewest_sequences(lengths, capacity, room=0):
    """Return the minimum number of sequences by exhaustive search over all piece orderings."""
    choices = (
        (length, lengths[:i] + lengths[i + 1 :]) for i, length in enumerate(lengths)
    )
    sequence_counts = (
        (length > room)
        + fewest_sequences(
            remaining, capacity, (capacity if length > room else room) - length
        )
        for length, remaining in choices
    )
    return min(sequence_counts, default=0)


def test_packing_plans_are_usually_optimal_and_at_most_one_sequence_over():
    samples = np.sort(np.random.default_rng(0).integers(2, 15, (20, 11)))
    plans = (plan_packing(np.bincount(lengths, minlength=21)) for lengths in samples)
    excess = [
        plan.total() - fewest_sequences(tuple(lengths), 20)
        for plan, lengths in zip(plans, samples.tolist())
    ]
    assert set(excess) <= {0, 1} and sum(excess) <= 4


def test_fit_patterns_finds_optimal_packing_missed_by_best_fit():
    histogram = np.bincount([51, 26, 23] * 6000 + [27, 27, 46] * 3000, minlength=101)
    patterns, repeats = fit_patterns(histogram)
    fitted = {
        tuple(pattern): round(count)
        for pattern, count in zip(patterns.T.tolist(), repeats)
        if count > 0.5
    }
    assert fitted == plan_packing(histogram) == {(51, 26, 23): 6000, (46, 27, 27): 3000}
    assert best_fit_decreasing(histogram).total() > 9000


def test_query_matches_reference_chunks_and_packs_near_optimally(spark, sample_dir):
    packed_rows = queries.pattern_packing(spark, sample_dir).collect()
    expected = reference_pieces(
        (
            (row["doc_id"], row["text"])
            for row in read_input_rows(sample_dir, "documents")
        ),
        2048,
    )
    assert sorted(tuple(row)[:5] for row in packed_rows) == sorted(
        (*piece, zlib.crc32(ids)) for *piece, ids in expected
    )
    assert (
        validate_and_count_sequences(packed_rows, 2048)
        <= sum(row.length for row in packed_rows) / 2048 + 2
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark, cluster_like):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(0, 30_000),
                " a" * 63,
                " a" * 64,
                *["same"] * 200,
            ]
        ),
        (None, "x"),
        (3, "one"),
    ]
    pieces_df = tokenize_and_chunk(
        documents(spark, rows), queries.PACKING_TOKENIZER, max_tokens=64
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df).selectExpr("*", "'old' AS offset"),
        capacity=64,
    )
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in build_packed_sequences(packed_df).collect()
    }
    assert Counter(tuple(row)[:5] for row in packed_rows) == Counter(
        reference_pieces(rows, 64)
    )
    assert validate_and_count_sequences(packed_rows, 64) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


@pytest.mark.parametrize("lengths", [[], [None, 0, 9]])
def test_pack_pieces_handles_empty_input_and_invalid_lengths(spark, lengths):
    pieces_df = spark.createDataFrame(
        [(1, 0, length) for length in lengths], "doc_id long, piece int, length long"
    )
    assert [
        (row.sequence_id, row.offset) for row in pack_pieces(pieces_df, 8).collect()
    ] == [(None, None)] * len(lengths)
