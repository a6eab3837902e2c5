"""Bin-pack document pieces into training sequences, using packing patterns fitted to their length histogram."""

import itertools
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from trajkit.llm.patterns import Pattern, plan_packing
from trajkit.llm.steps import settle
from trajkit.operators.ranking import with_row_number
from trajkit.sources.tables import create_small_dataframe

_SLOT_SCHEMA = "length long, first long, end long, together long, first_sequence long, first_offset long"


def _iter_slots(plan: Counter[Pattern]) -> Iterator[dict]:
    """Yield each pattern's slots, with the zero-based range of same-length pieces assigned to each slot."""
    assigned_counts, num_sequences = Counter(), 0
    for pattern, repeats in sorted(plan.items()):
        offset = 0
        for length, run in itertools.groupby(pattern):
            pieces_per_sequence = len(list(run))
            yield {
                "length": length,
                "first": assigned_counts[length],
                "end": assigned_counts[length] + repeats * pieces_per_sequence,
                "together": pieces_per_sequence,
                "first_sequence": num_sequences,
                "first_offset": offset,
            }
            assigned_counts[length] += repeats * pieces_per_sequence
            offset += length * pieces_per_sequence
        num_sequences += repeats


def _length_histogram(lengths: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in lengths.groupBy("length").count().collect():
        histogram[length] = count
    return histogram


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, replacing any columns with those names.

    ``pieces`` has ``doc_id``, ``piece`` and ``length``; other columns, such as the token IDs, pass through. Sequences
    are numbered from 0 and filled without gaps up to ``capacity``. One plan is built for the whole table from at most
    ``capacity`` counts. Each piece is then assigned a slot by its rank among pieces of the same length. Ranking is
    range-partitioned, so the work is spread over all tasks even when lengths are skewed.

    Pieces of equal length are ordered by ``doc_id`` and ``piece``, nulls first, and duplicate rows are placed
    separately. A piece whose length is null, below 1 or above ``capacity`` gets nulls. Empty input gives empty output.
    """
    rows = pieces.select(
        struct("*").alias("given"), monotonically_increasing_id().alias("row")
    )
    materialized = settle(rows, "zstd")
    lengths = materialized.select(
        "row",
        "given.doc_id",
        "given.piece",
        col("given.length").cast("long").alias("length"),
    )
    lengths = lengths.filter(col("length").between(1, capacity))
    # The plan is small enough to broadcast: a few rows per length up to the capacity, regardless of the piece count.
    slots = create_small_dataframe(
        pieces.sparkSession,
        list(_iter_slots(plan_packing(_length_histogram(lengths, capacity)))),
        _SLOT_SCHEMA,
    )
    index_in_slot = col("number") - 1 - col("first")
    assignments = (
        with_row_number(lengths, ["length"], ["doc_id", "piece", "row"], "number")
        .join(broadcast(slots), "length")
        .filter((index_in_slot >= 0) & (col("number") <= col("end")))
        .select(
            "row",
            (
                col("first_sequence")
                + call_function("div", index_in_slot, col("together"))
            ).alias("sequence_id"),
            (
                col("first_offset") + index_in_slot % col("together") * col("length")
            ).alias("offset"),
        )
    )
    output_row = (
        col("given")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        materialized.join(assignments, "row", "left")
        .select(output_row.alias("placed"))
        .select("placed.*")
    )


def build_packed_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``, with its ``ids`` and the ``doc_ids`` and ``lengths`` of its pieces.

    A sequence has at most as many pieces as tokens, so every group is small.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed_pieces.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
