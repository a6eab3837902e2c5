"""Quantize each run's pool of vectors to an integer grid for clustering, and choose its initial centroids.

The grid is much finer than any cluster. Distances and sums on it are exact, so equal vectors share a cluster and no
result depends on how the vectors are partitioned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank

from trajkit.models.pca import group_indices_by_run, to_unit_vectors

VECTORS_PER_CLUSTER = 10
MIN_CLUSTERS = 2
MAX_CLUSTERS = 500
OVERSAMPLING_ROUNDS = 2

_GRID_STEPS_PER_DEVIATION = 2**16
_ROWS_PER_BLOCK = 256
_TRIALS_PER_SEED = 4


@dataclass(frozen=True)
class Pool:
    """The projection and cluster count for a run's vectors combined with the human vectors."""

    k: int
    origin: np.ndarray
    axes: np.ndarray

    @classmethod
    def of(cls, projection: Row) -> "Pool":
        minority_size = min(
            projection.human_size, projection.pool_size - projection.human_size
        )
        k = min(max(minority_size // VECTORS_PER_CLUSTER, MIN_CLUSTERS), MAX_CLUSTERS)
        scale = _GRID_STEPS_PER_DEVIATION / projection.deviation
        return cls(
            k, np.array(projection.mean), np.array(projection.components).T * scale
        )


def filter_to_pools(vectors: DataFrame, pools: dict[int, Pool]) -> DataFrame:
    return vectors.filter(col("run_id").isNull() | col("run_id").isin(*pools))


def project_batches(
    batches: Iterator[pa.RecordBatch], pools: dict[int, Pool]
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """For each batch and run, yield the run ID, the IDs of the vectors in its pool, and their quantized projections."""
    for batch in batches:
        vectors = to_unit_vectors(batch)
        indices_by_run = group_indices_by_run(batch)
        empty = np.empty(0, np.int64)
        for run_id, pool in pools.items():
            rows = np.concatenate(
                [indices_by_run.get(None, empty), indices_by_run.get(run_id, empty)]
            )
            if len(rows):
                ids = batch.select(["run_id", "feature_id"]).take(rows)
                yield run_id, ids, np.rint((vectors[rows] - pool.origin) @ pool.axes)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum(
        (points**2).sum(axis=1)[:, None]
        + ((centroids**2).sum(axis=1) - 2 * points @ centroids.T),
        0,
    )


def search(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index and its squared distances to the nearest and second-nearest."""
    nearest = np.empty(len(points), np.int32)
    nearest_dist = np.empty(len(points))
    second_dist = np.empty(len(points))
    for start in range(0, len(points), _ROWS_PER_BLOCK):
        block = slice(start, start + _ROWS_PER_BLOCK)
        distances = squared_distances(points[block], centroids)
        nearest[block] = distances.argmin(axis=1)
        min_indices = np.arange(len(distances)), nearest[block]
        nearest_dist[block], distances[min_indices] = distances[min_indices], np.inf
        second_dist[block] = distances.min(axis=1)
    return nearest, nearest_dist, second_dist


def _compute_sampling_keys(
    points: np.ndarray, candidates: np.ndarray | None, seed: int
) -> np.ndarray:
    """Return an exponentially distributed key per point, for weighted sampling without replacement.

    Keys are derived from a seeded hash of the point and divided by its squared distance to the nearest of the
    ``candidates``, if given, so distant points tend to get smaller keys.
    """
    hashes = points.astype(np.int64) @ np.random.default_rng(seed).integers(
        2**63, size=points.shape[1]
    )
    keys = -np.log(((hashes >> 12) + 2**51 + 0.5) / 2**52)
    if candidates is None:
        return keys
    distances = search(points, candidates)[1]
    return np.divide(
        keys, distances, out=np.full(len(points), np.inf), where=distances > 0
    )


def _oversample(
    vectors: DataFrame, pools: dict[int, Pool], candidates: dict, seed: int
) -> dict[int, np.ndarray]:
    """Extend each pool's ``candidates`` with up to k points, sampled by squared distance using the smallest keys."""

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reservoirs = {}
        for run_id, _, points in project_batches(batches, pools):
            rows = np.column_stack(
                [_compute_sampling_keys(points, candidates.get(run_id), seed), points]
            )
            rows = np.vstack(
                [rows[np.isfinite(rows[:, 0])], reservoirs.get(run_id, rows[:0])]
            )
            reservoirs[run_id] = rows[
                np.unique(rows[:, 0], return_index=True)[1][: pools[run_id].k]
            ]
        for run_id, rows in reservoirs.items():
            points = pa.array(list(rows[:, 1:]), pa.list_(pa.float64()))
            yield pa.record_batch(
                {
                    "run_id": np.full(len(rows), run_id),
                    "lot": rows[:, 0],
                    "point": points,
                }
            )

    sampled = (
        filter_to_pools(vectors, pools)
        .mapInArrow(sample_partition, "run_id bigint, lot double, point array<double>")
        .withColumn(
            "place", dense_rank().over(Window.partitionBy("run_id").orderBy("lot"))
        )
        .filter(col("place") <= max(pool.k for pool in pools.values()))
        .dropDuplicates(["run_id", "place"])
    )
    updated_candidates = dict(candidates)
    for batch in filter(
        len, sampled.toArrow().sort_by("lot").combine_chunks().to_batches()
    ):
        points = batch["point"].to_numpy(zero_copy_only=False)
        for run_id, rows in group_indices_by_run(batch).items():
            updated_candidates[run_id] = np.vstack(
                [*candidates.get(run_id, []), *points[rows[: pools[run_id].k]]]
            )
    return updated_candidates


def _compute_candidate_weights(
    vectors: DataFrame, pools: dict[int, Pool], candidates: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Count, for each candidate, the vectors in its pool that have it as their nearest candidate."""

    def count_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for run_id, _, points in project_batches(batches, pools):
            nearest, counts = np.unique(
                search(points, candidates[run_id])[0], return_counts=True
            )
            yield pa.record_batch(
                {
                    "run_id": np.full(len(counts), run_id),
                    "candidate": nearest,
                    "weight": counts,
                }
            )

    counts = filter_to_pools(vectors, pools).mapInArrow(
        count_assignments, "run_id bigint, candidate int, weight bigint"
    )
    weights = {run_id: np.zeros(len(points)) for run_id, points in candidates.items()}
    for run_id, candidate, weight in (
        counts.groupBy("run_id", "candidate").agg(F.sum("weight")).collect()
    ):
        weights[run_id][candidate] = weight
    return weights


def _greedy_kmeans_plus_plus(
    candidates: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Select at most k of the weighted candidates by greedy k-means++.

    Each step samples a few candidates in proportion to their cost and keeps the one that minimizes the total cost.
    """
    rng = np.random.default_rng(0)
    distances = squared_distances(candidates, candidates)
    selected = [weights.argmax()]
    costs = weights * distances[selected[0]]
    while len(selected) < k and costs.any():
        trials = rng.choice(len(costs), _TRIALS_PER_SEED, p=costs / costs.sum())
        trial_costs = np.minimum(costs, weights * distances[trials])
        best = trial_costs.sum(axis=1).argmin()
        selected.append(trials[best])
        costs = trial_costs[best]
    return candidates[selected]


def seeds(vectors: DataFrame, pools: dict[int, Pool]) -> dict[int, np.ndarray]:
    """Initialize each pool's centroids with k-means|| (Bahmani et al., 2012), which also finds small, distant clusters."""
    candidates = {}
    for seed in range(1 + OVERSAMPLING_ROUNDS):
        candidates = _oversample(vectors, pools, candidates, seed)
    weights = _compute_candidate_weights(vectors, pools, candidates)
    return {
        run_id: _greedy_kmeans_plus_plus(points, weights[run_id], pools[run_id].k)
        for run_id, points in candidates.items()
    }
