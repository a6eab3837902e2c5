from functools import partial

import numpy as np
import pytest

from tests.llm.corpus import (
    reference_components,
    read_input_rows,
    with_conflicting_columns,
)
from trajkit.llm import binary_codes, queries
from trajkit.llm.binary_codes import (
    BinaryCoder,
    RecallError,
    learn_rotation,
    normalize_rows,
)
from trajkit.llm.embedding_dedup import group_similar_embeddings


def reference_groups(vectors):
    """Map each id to its degree and component id (the lowest reachable id) by brute-force pairwise comparison."""
    ids = list(vectors)
    unit_vectors = normalize_rows(np.array(list(vectors.values())))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(ids), dtype=bool)
    component_ids = reference_components(
        ids, ((ids[left], ids[right]) for left, right in np.argwhere(adjacency))
    )
    return {
        vec_id: (degree, component_ids[vec_id])
        for vec_id, degree in zip(ids, adjacency.sum(axis=1).tolist())
    }


def collect_groups(spark, rows, **options):
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )
    result = group_similar_embeddings(embeddings_df, **options).collect()
    assert all(row.kept == (row.vec_id == row.component_id) for row in result)
    assert len({row.vec_id for row in result}) == len(result)
    return {row.vec_id: (row.n_links, row.component_id) for row in result}


def rotate_to_cosines(unit_vectors, cosines, rng):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return (
        cosines[:, None] * unit_vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal
    )


def test_query_matches_brute_force(spark, sample_dir):
    expected = reference_groups(
        {
            row["vec_id"]: row["embedding"]
            for row in read_input_rows(sample_dir, "embeddings")
        }
    )
    actual = queries.embedding_near_duplicates(spark, sample_dir).collect()
    assert {row.vec_id: (row.n_links, row.component_id) for row in actual} == expected


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    unit_vectors = normalize_rows(rng.normal(0.3, 1, (1500, 64)))
    vectors = dict(
        enumerate(
            np.vstack(
                [
                    unit_vectors,
                    7
                    * rotate_to_cosines(
                        unit_vectors, rng.uniform(0.89, 0.91, 1500), rng
                    ),
                ]
            ).tolist()
        )
    )
    expected = reference_groups(vectors)
    actual = collect_groups(spark, vectors.items(), sample_rows=500)
    assert all(
        actual[vec_id] in (expected_group, (0, vec_id))
        for vec_id, expected_group in expected.items()
    )
    assert sum(degree for degree, _ in actual.values()) >= 0.95 * sum(
        degree for degree, _ in expected.values()
    )


@pytest.mark.parametrize("rows_per_chunk", [8, 48])
def test_handles_skewed_buckets_duplicates_and_invalid_rows(
    spark, cluster_like, rows_per_chunk
):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=16) + rng.normal(0, 0.05, (150, 16))
    others = rng.normal(size=(60, 16))
    # These vectors are too distant to join the cluster's core, but similar enough to link to all of its members.
    others[:20] = rotate_to_cosines(
        normalize_rows(cluster[:1]), np.array([0.97]), rng
    ) + rng.normal(0, 0.001, (20, 16))
    vectors = dict(
        enumerate(
            rng.permutation(
                np.vstack([cluster, others, cluster[[0] * 40], others[:5]])
            ).tolist(),
            -9,
        )
    )
    vectors |= {500: [1e300, 1e300] + [0.0] * 14, 501: [1e-300, 1e-300] + [0.0] * 14}
    invalid_vectors = dict(
        enumerate(
            [
                None,
                [],
                [0.0] * 16,
                [0.0] * 16,
                [1.0, None],
                [float("nan")],
                [float("inf")],
            ],
            600,
        )
    )
    rows = [
        *(vectors | {501: [1e-300, 1e-300]} | invalid_vectors).items(),
        (None, vectors[0]),
        (3, vectors[3]),
    ]
    expected = reference_groups(vectors) | {
        vec_id: (0, vec_id) for vec_id in invalid_vectors
    }
    assert collect_groups(spark, rows, rows_per_chunk=rows_per_chunk) == expected


def test_loose_cluster_is_compared_exactly_without_duplicate_pairs(spark):
    rng = np.random.default_rng(2)
    cluster = rotate_to_cosines(
        np.tile(normalize_rows(rng.normal(size=(1, 64))), (600, 1)),
        np.full(600, 0.945),
        rng,
    )
    vectors = dict(
        enumerate(
            rng.permutation(np.vstack([cluster, rng.normal(size=(900, 64))])).tolist()
        )
    )
    assert collect_groups(
        spark, vectors.items(), rows_per_chunk=128
    ) == reference_groups(vectors)


def test_empty_input_returns_no_rows(spark):
    assert collect_groups(spark, []) == {}


def test_learned_rotation_reduces_quantization_error():
    points = np.random.default_rng(0).normal(size=(2000, 8)) * np.geomspace(4, 0.2, 8)
    initial, learned = (
        learn_rotation(points, np.random.default_rng(1), steps) for steps in (0, 20)
    )
    assert learned @ learned.T == pytest.approx(np.eye(8), abs=1e-9)
    assert np.abs(points @ learned).sum() > np.abs(points @ initial).sum()


@pytest.mark.parametrize(
    ("rows", "width", "mean"), [(2000, 64, 0.4), (1, 64, 0), (300, 2, 0), (500, 768, 3)]
)
def test_fit_learns_enough_hash_tables_for_any_data_shape(rows, width, mean):
    rng = np.random.default_rng(0)
    sample = normalize_rows(rng.normal(mean, 1, (rows, width)))
    coder = BinaryCoder.fit(sample, key_bits=10, cosine=0.9, recall=0.97, seed=0)
    unit_vectors = sample[rng.integers(rows, size=2000)]
    left_keys, right_keys = (
        coder.keys(coder.codes(side))
        for side in (
            unit_vectors,
            rotate_to_cosines(unit_vectors, np.full(2000, 0.9), rng),
        )
    )
    assert (left_keys == right_keys).any(axis=1).mean() >= 0.93


def test_fit_with_keys_sized_for_hundreds_of_billions_of_vectors_meets_recall_or_raises(
    monkeypatch,
):
    monkeypatch.setattr(
        binary_codes, "learn_rotation", partial(learn_rotation, steps=2)
    )
    rng = np.random.default_rng(0)
    sample = normalize_rows(rng.normal(size=(600, 32)))
    unit_vectors = normalize_rows(rng.normal(size=(3000, 32)))
    coder = BinaryCoder.fit(sample, key_bits=38, cosine=0.9, recall=0.97, seed=0)
    batches = np.split(
        np.stack(
            [unit_vectors, rotate_to_cosines(unit_vectors, np.full(3000, 0.9), rng)]
        ),
        15,
        axis=1,
    )
    collisions = [
        np.equal(*(coder.keys(coder.codes(side)) for side in batch)).any(axis=1)
        for batch in batches
    ]
    assert coder.tables > 1024 and np.mean(collisions) >= 0.97
    with pytest.raises(RecallError):
        BinaryCoder.fit(sample, key_bits=60, cosine=0.1, recall=0.97, seed=0)


def test_bits_are_balanced_for_uncentered_vectors():
    sample = normalize_rows(np.random.default_rng(0).normal(0.4, 1, (4000, 32)))
    bit_means = (
        BinaryCoder.fit(sample, key_bits=10, cosine=0.9, recall=0.97, seed=0)
        .codes(sample)
        .mean(axis=0)
    )
    assert bit_means == pytest.approx(0.5, abs=0.05)
