"""Near-duplicate detection with SimHash, using a grid join on per-segment popcounts."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
)

from trajkit.llm.arrays import sizes_to_group_ids, concat_ranges
from trajkit.llm.components import connected_components
from trajkit.llm.steps import select_id_and_text, settle
from trajkit.llm.words import Words, split_batches
from trajkit.operators.relational import repartition_by_keys
from trajkit.operators.skew import fits_broadcast, salted_join

HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(texts, lower=True)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = sizes_to_group_ids(shingle_counts)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    shingles = words.phrases(
        starts, np.minimum(starts + shingle_words, words.bounds[1:][text_indices])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)),
        "<u8",
        len(starts),
    )
    # Deriving bit counts from byte histograms takes 8 passes over the hashes instead of 64.
    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def compute_simhashes(docs_df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint``, a long of the bits set in over half of its shingles' XXH64 hashes.

    Shingles are word n-grams, split on ASCII whitespace with A-Z lowercased; repeated shingles count each time. A text
    with fewer than ``shingle_words`` words is a single shingle. Null texts and texts without words get fingerprint 0.
    """

    def simhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": _compute_fingerprints(batch["text"], shingle_words),
                }
            )

    # Use mapInArrow because with a UDF, Spark would also buffer every text on the heap until its result returns.
    return select_id_and_text(docs_df).mapInArrow(
        simhash, "doc_id long, fingerprint long"
    )


def _segment_popcounts(segment_bits: int) -> Column:
    """Return the popcount of each segment of ``fingerprint``, packed into the corresponding segments of one long."""
    segments = (
        (shift, f"shiftrightunsigned(fingerprint, {shift})")
        for shift in range(0, 64, segment_bits)
    )
    popcounts = (
        f"shiftleft(bigint(bit_count({bits} & {2**segment_bits - 1})), {shift})"
        for shift, bits in segments
    )
    return expr(" | ".join(popcounts))


def _explode_neighbor_cells(
    points_df: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Pair each ``fingerprint`` with every grid ``cell`` within Manhattan distance ``radius`` of its own cell."""
    moves = [(0, 0), *itertools.product(range(0, 64, segment_bits), (-1, 1))]
    explode_moves_expr = f"inline(array({', '.join(map(str, moves))})) AS (place, step)"
    for iteration in range(radius):
        points_df = (
            points_df.selectExpr("*", explode_moves_expr)
            .selectExpr(
                "*", f"shiftrightunsigned(cell, place) & {2**segment_bits - 1} AS bits"
            )
            .filter(f"bits + step BETWEEN 0 AND {segment_bits}")
            .selectExpr(
                "fingerprint", "cell ^ shiftleft(bits ^ (bits + step), place) AS cell"
            )
        )
        if iteration:
            points_df = points_df.distinct()
    return points_df


def find_similar_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 2, segment_bits: int = 2
) -> DataFrame:
    """Return all pairs ``left < right`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Each fingerprint maps to a grid point whose coordinates are the popcounts of its segments. Flipping one bit moves
    the point by one step, so Manhattan distance never exceeds Hamming distance. Two points within ``max_distance``
    share a cell about half that distance from each. The range join thus becomes an equi-join on those cells, and
    Hamming distance is computed only for the resulting candidate pairs.

    A cell holds only nearby points, so even a very large cluster of near-duplicates is spread over many cells. Narrow
    segments keep false positives rare at any corpus size. A point expands to about ``(100 / segment_bits) ** r`` cells
    at radius ``r``, so use wider segments for distances above 2.
    """
    if segment_bits not in (2, 4, 8, 16, 32) or max_distance < 0:
        raise ValueError(
            "Segments must be 2, 4, 8, 16 or 32 bits wide, and the distance cannot be negative."
        )
    distinct_df = repartition_by_keys(
        fingerprints_df.select("fingerprint").distinct(), "fingerprint"
    )
    points_df = distinct_df.withColumn("cell", _segment_popcounts(segment_bits))
    left_df = _explode_neighbor_cells(
        points_df, max_distance // 2, segment_bits
    ).withColumnRenamed("fingerprint", "left")
    right_df = _explode_neighbor_cells(
        points_df, (max_distance + 1) // 2, segment_bits
    ).withColumnRenamed("fingerprint", "right")
    is_within_distance = bit_count(col("left").bitwiseXOR(col("right"))) <= max_distance
    # Force a sort-merge join: the planner ignores the explode, underestimates the size dozens of times, and would broadcast.
    candidates_df = left_df.join(right_df.hint("merge"), "cell")
    return (
        candidates_df.filter((col("left") < col("right")) & is_within_distance)
        .drop("cell")
        .distinct()
    )


def cluster_by_simhash(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segment_bits: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in the connected component) for each row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Fingerprints are deduplicated
    before the join. Null and empty texts have fingerprint 0 and are clustered like any other. Duplicate input rows are
    preserved. Rows with a null id are clustered too, but never supply the ``component_id``, so it is null for a
    component with only such rows. Very long texts are hashed in full, which takes about 40 times their size in task
    memory. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints_df = settle(compute_simhashes(docs_df, shingle_words))
    components_df = connected_components(
        find_similar_fingerprints(fingerprints_df, max_distance, segment_bits)
    )
    # Avoid broadcast joins: these tables grow with the corpus and would take several times their stored size on the driver.
    duplicates_df = settle(
        fingerprints_df.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .join(
            components_df.withColumnRenamed("node", "fingerprint").hint("merge"),
            "fingerprint",
            "left",
        )
        .filter((col("copies") > 1) | col("component").isNotNull())
        .select(
            "fingerprint",
            "first_id",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    component_ids_df = settle(
        duplicates_df.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    labeled_df = salted_join(
        duplicates_df, component_ids_df.hint("merge"), ["component"], ["fingerprint"]
    )
    labeled_df = settle(labeled_df.select("fingerprint", "component_id"))
    return salted_join(
        fingerprints_df, labeled_df.hint("merge"), ["fingerprint"], ["doc_id"], "left"
    ).select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one unmodified row per cluster, the one with the minimum ``doc_id``. Rows with a null id are always kept."""
    clusters_df = cluster_by_simhash(docs_df, shingle_words, max_distance).dropna(
        subset="doc_id"
    )
    is_min_id = bool_or(col("doc_id") == col("component_id")).alias("is_least")
    duplicate_ids_df = settle(
        clusters_df.groupBy("doc_id")
        .agg(is_min_id, count("*").alias("n"))
        .filter("n > 1 OR NOT is_least")
    )
    repeated_min_ids_df = duplicate_ids_df.filter("is_least")
    can_broadcast = fits_broadcast(duplicate_ids_df, lit(32))

    def filter_docs(ids_df: DataFrame, how: str) -> DataFrame:
        return docs_df.join(
            broadcast(ids_df) if can_broadcast else ids_df,
            docs_df["doc_id"] == ids_df["doc_id"],
            how,
        )

    unique_df = filter_docs(duplicate_ids_df, "anti")
    return (
        unique_df
        if repeated_min_ids_df.isEmpty()
        else unique_df.union(
            filter_docs(repeated_min_ids_df, "semi").dropDuplicates(["doc_id"])
        )
    )
