import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_components,
    random_text,
    read_input_rows,
    tokenize_words,
)
from trajkit.llm import queries, simhash
from trajkit.llm.simhash import (
    find_similar_fingerprints,
    drop_near_duplicates,
    cluster_by_simhash,
)
from trajkit.llm.steps import settle
from trajkit.operators import skew


def reference_simhash(text):
    words = tokenize_words(text, lower=True)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def reference_groups(texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = (
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= 2
    )
    return {
        doc_id: (fingerprints[doc_id], component_id)
        for doc_id, component_id in reference_components(fingerprints, edges).items()
    }


def test_query_matches_all_pairs_reference(spark, sample_dir):
    expected = reference_groups(
        {row["doc_id"]: row["text"] for row in read_input_rows(sample_dir, "documents")}
    )
    actual = queries.simhash_near_duplicates(spark, sample_dir).collect()
    assert sorted(actual) == [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, (bits, component_id) in sorted(expected.items())
    ]


def test_clusters_edge_cases_and_transitive_duplicates_without_broadcast(
    spark, cluster_like, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    chained_texts = [
        f"{random_text(0, 3000)} {random_text(1, 8 * step)}" for step in range(40)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *chained_texts,
                random_text(2, 200_000),
                *["Same text"] * 30,
            ],
            start=-3,
        )
    )
    expected = reference_groups(texts)
    assert (
        max(
            (bits ^ expected[component_id][0]).bit_count()
            for bits, component_id in expected.values()
        )
        > 2
    )

    extra_rows = [(0, texts[0]), (None, "same TEXT"), (None, "like no other")]
    actual = cluster_by_simhash(
        documents(spark, [*texts.items(), *extra_rows])
    ).collect()
    expected_rows = [(doc_id, *expected[doc_id]) for doc_id in [*texts, 0]]
    expected_rows += [
        (None, *expected[max(texts)]),
        (None, reference_simhash("like no other"), None),
    ]
    assert Counter(
        (doc_id, bits % 2**64, component_id) for doc_id, bits, component_id in actual
    ) == Counter(expected_rows)


@pytest.mark.parametrize(("distance", "segment_bits"), [(1, 32), (2, 2), (3, 8)])
def test_grid_join_finds_all_pairs_within_hamming_distance(
    spark, distance, segment_bits
):
    rng = random.Random(distance)
    centers = [0, 2**64 - 1, 2**63, rng.getrandbits(64)]
    bit_positions = [0, 1, 2, 3, 30, 31, 32, 33, 61, 62, 63]
    fingerprints = {
        center ^ sum(1 << bit for bit in rng.sample(bit_positions, n % 5))
        for center in centers
        for n in range(60)
    }
    signed = sorted(np.array(list(fingerprints), np.uint64).view(np.int64).tolist())
    expected = [
        (a, b)
        for a, b in itertools.combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    fingerprints_df = spark.createDataFrame(
        [(bits,) for bits in signed * 2], "fingerprint long"
    )
    assert (
        sorted(
            find_similar_fingerprints(fingerprints_df, distance, segment_bits).collect()
        )
        == expected
    )


@pytest.mark.parametrize("distance", [1, 2])
def test_grid_join_avoids_broadcast_despite_small_size_estimate(
    spark, capsys, distance
):
    fingerprints_df = settle(spark.range(100).selectExpr("xxhash64(id) AS fingerprint"))
    find_similar_fingerprints(fingerprints_df, distance).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [cell" in plan and "Broadcast" not in plan


@pytest.fixture
def grouping_plans(spark, monkeypatch, capsys):
    """Return the physical plans for fingerprinting a small corpus and assigning its component IDs."""

    def explain_and_materialize(df):
        df.explain()
        return settle(df)

    monkeypatch.setattr(simhash, "settle", explain_and_materialize)
    clusters_df = explain_and_materialize(
        cluster_by_simhash(documents(spark, [(1, "a b c"), (2, "A B C"), (3, "d e f")]))
    )
    assert sorted(clusters_df.select("doc_id", "component_id").collect()) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]
    return capsys.readouterr().out


def test_component_ids_are_assigned_without_broadcast(grouping_plans):
    assert (
        grouping_plans.count("SortMergeJoin") == 3 and "Broadcast" not in grouping_plans
    )


def test_fingerprinting_uses_map_in_arrow_to_avoid_buffering_texts_on_heap(
    grouping_plans,
):
    assert "MapInArrow" in grouping_plans and "EvalPython" not in grouping_plans


def test_large_duplicate_cluster_is_salted_and_has_one_component_id(spark, capsys):
    docs_df = spark.range(10_000).selectExpr(
        "id AS doc_id", "if(id < 5, string(id), 'a b c') AS text"
    )
    clusters_df = cluster_by_simhash(docs_df)
    clusters_df.explain()
    assert "_salt" in capsys.readouterr().out
    assert sorted(clusters_df.select("doc_id", "component_id").collect()) == [
        (n, min(n, 5)) for n in range(10_000)
    ]


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_all_columns(spark):
    docs_df = documents(
        spark,
        [
            (5, "a b c"),
            (2, "A  b c"),
            (3, None),
            (4, ""),
            (None, "a b c"),
            (9, "d e f"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert {row.doc_id for row in deduplicated_df.collect()} == {2, 3, 9, None}


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_simhash(documents(spark, [])).isEmpty()
