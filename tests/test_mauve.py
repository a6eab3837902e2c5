"""Test each MAUVE stage against an in-memory NumPy reference implementation."""

import numpy as np
import pytest

from tests.helpers import assert_same_rows, make_df, records, write_tables
from trajkit.models import kmeans
from trajkit.models.pools import Pool, seeds
from trajkit.plans.naturalness import measure_mauve, quantise_features
from trajkit.queries import features
from trajkit.sources.tables import Tables


def reference_projections(spark, data_dir):
    """Yield each run's ID, pooled rows, PCA projections and explained variance ratios of the retained components."""
    rows = {
        row["feature_id"]: row
        for row in records(Tables(spark, data_dir)["text_features"])
    }.values()
    arrays = ((row, np.array(row["features"] or [], float)) for row in rows)
    valid_rows = [
        row
        for row, values in arrays
        if len(values) == 32 and np.isfinite(values).all() and values.any()
    ]
    for run_id in {row["run_id"] for row in valid_rows} - {None}:
        pool = [row for row in valid_rows if row["run_id"] in (None, run_id)]
        vectors = np.array([row["features"] for row in pool])
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        u, singular_values, _ = np.linalg.svd(
            vectors - vectors.mean(axis=0), full_matrices=False
        )
        variance_ratios = singular_values**2 / (singular_values**2).sum()
        num_components = np.argmax(variance_ratios.cumsum() >= 0.9) + 1
        yield run_id, pool, (u * singular_values)[:, :num_components], variance_ratios[
            :num_components
        ]


def make_feature_rows(*run_matrices):
    vectors = [
        (run_id, list(vector)) for run_id, matrix in run_matrices for vector in matrix
    ]
    return [
        {"feature_id": n, "run_id": run_id, "features": vector}
        for n, (run_id, vector) in enumerate(vectors)
    ]


def test_pca_matches_svd(spark, data_dir):
    actual = {
        (row.run_id, row.component): tuple(row)[2:]
        for row in features.feature_pca(spark, data_dir).collect()
    }
    for run_id, pool, _, variance_ratios in reference_projections(spark, data_dir):
        for component, expected in enumerate(
            zip(variance_ratios, variance_ratios.cumsum()), 1
        ):
            assert actual.pop((run_id, component)) == pytest.approx(
                (len(pool), *expected), rel=1e-9
            )
    assert not actual


def test_clusters_converge_and_are_mostly_non_empty(spark, data_dir):
    actual = {
        (row.run_id, row.feature_id): row
        for row in features.feature_clusters(spark, data_dir).collect()
    }
    for run_id, pool, points, _ in reference_projections(spark, data_dir):
        assigned = [actual.pop((run_id, row["feature_id"])) for row in pool]
        assert [row.is_human for row in assigned] == [
            row["run_id"] is None for row in pool
        ]
        num_human, labels = sum(row.is_human for row in assigned), np.array(
            [row.cluster_id for row in assigned]
        )
        k, cluster_ids = max(2, min(num_human, len(pool) - num_human) // 10), np.unique(
            labels
        )
        assert (
            0 <= cluster_ids.min()
            and cluster_ids.max() < k
            and len(cluster_ids) >= 0.8 * k
        )

        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in cluster_ids]
        )
        nearest = cluster_ids[
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        ]
        assert (nearest == labels).mean() >= 0.95
        vectors = [tuple(row["features"]) for row in pool]
        assert len(set(zip(vectors, labels))) == len(set(vectors))
    assert not actual


def test_clusters_are_independent_of_partitioning_and_page_size(
    spark, awkward_dir, out, request, monkeypatch
):
    features_df = Tables(spark, awkward_dir)["text_features"]
    expected = quantise_features(features_df, out).toArrow()
    request.getfixturevalue("cluster_like")
    monkeypatch.setattr(kmeans, "_DIMENSIONS_PER_PAGE", 2 * 32)
    assert_same_rows(quantise_features(features_df, out), expected)


def test_raises_when_kmeans_does_not_converge(spark, awkward_dir, out, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    with pytest.raises(kmeans.ConvergenceError, match=r"runs \[0, 1, 3\]"):
        quantise_features(Tables(spark, awkward_dir)["text_features"], out)


def test_distance_bounds_prune_most_searches_without_changing_assignments():
    rng = np.random.default_rng(0)
    points = np.rint(
        1000 * rng.normal(np.repeat(rng.normal(0, 4, (20, 6)), 200, axis=0))
    )
    state = kmeans.Clustering(points[::200], points[::200])
    members = state.unassigned(points)
    search_counts = []
    for _ in range(6):
        search_counts.append(state.reassign(members))
        assert (
            members["cluster"]
            == np.linalg.norm(points[:, None] - state.centres, axis=2).argmin(axis=1)
        ).all()
        labels, sizes = np.unique(members["cluster"], return_counts=True)
        state = state.advanced(
            labels,
            sizes,
            np.array([points[members["cluster"] == c].sum(axis=0) for c in labels]),
        )
    assert search_counts[0] == len(points) and search_counts[-1] < len(points) / 10


def test_seeding_finds_small_distant_clusters_missed_by_uniform_sampling(spark):
    axes = np.eye(32)
    vectors = np.vstack(
        [np.random.default_rng(0).normal(axes[0], 1e-4, (3000, 32)), axes[1:5]]
    )
    features_df = make_df(
        spark, "text_features", make_feature_rows((None, vectors))
    ).repartition(3)
    (centroids,) = seeds(features_df, {1: Pool(5, np.zeros(32), 2**16 * axes)}).values()
    assert sorted(centroids.argmax(axis=1)) == [0, 1, 2, 3, 4]


def reference_frontier_area(human_counts, model_counts):
    p, q = (np.array(counts) / sum(counts) for counts in (human_counts, model_counts))

    def exp_neg_kl(dist, mixture):
        return np.exp(-5 * sum(a * np.log(a / b) for a, b in zip(dist, mixture) if a))

    mixtures = [w * p + (1 - w) * q for w in np.linspace(1e-6, 1 - 1e-6, 25)]
    curve = [
        (1, 0),
        *((exp_neg_kl(q, mixture), exp_neg_kl(p, mixture)) for mixture in mixtures),
        (0, 1),
    ]
    return sum(
        (x0 - x1) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(curve, curve[1:])
    )


def test_mauve_decreases_as_model_diverges_from_human_distribution(spark, out):
    rng = np.random.default_rng(0)
    human = rng.normal(size=(200, 32))
    rows = make_feature_rows(
        (None, human), (1, human), (2, rng.normal(0.3, size=(200, 32))), (3, human + 5)
    )
    scores = (
        measure_mauve(make_df(spark, "text_features", rows), out)
        .orderBy("run_id")
        .collect()
    )
    for row in scores:
        assert (
            len(row.human_counts),
            sum(row.human_counts),
            sum(row.model_counts),
        ) == (20, 200, 200)
        assert row.mauve == pytest.approx(
            reference_frontier_area(row.human_counts, row.model_counts)
        )
    same, near, far = (row.mauve for row in scores)
    assert same == pytest.approx(1) and same > near > far and far < 0.05


def test_pools_without_variance_or_human_rows_produce_no_clusters(spark, tmp_path):
    constant_rows = make_feature_rows(
        (None, np.full((30, 32), 0.1)), (1, np.full((30, 32), 0.3))
    )
    assert features.feature_pca(
        spark, write_tables(tmp_path / "constant", text_features=constant_rows)
    ).isEmpty()
    no_human_dir = write_tables(
        tmp_path / "lonely", text_features=make_feature_rows((1, np.eye(32)))
    )
    assert not features.feature_pca(spark, no_human_dir).isEmpty()
    assert (
        features.mauve_score(spark, no_human_dir).isEmpty()
        and features.mauve_frontier(spark, no_human_dir).isEmpty()
    )


def test_near_duplicate_vectors_leave_few_empty_clusters(spark, out):
    rng = np.random.default_rng(0)
    near_duplicates = np.outer(rng.uniform(1, 9, 400), rng.normal(size=32))
    rows = make_feature_rows(
        *(
            (run_id, np.vstack([near_duplicates, rng.normal(size=(100, 32))]))
            for run_id in (None, 1)
        )
    )
    assert (
        quantise_features(make_df(spark, "text_features", rows), out)
        .select("cluster_id")
        .distinct()
        .count()
        >= 45
    )
