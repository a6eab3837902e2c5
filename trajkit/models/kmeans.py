"""K-means clustering of each run's projected pool, with many runs batched into each pass.

Centroids are broadcast, and tasks return per-cluster sums. MLlib would need a separate series of jobs for every run.
Each point is stored with its cluster and a lower bound on its distance to all other centroids (Hamerly, 2010). A pass
does at most one nearest-centroid search, and only for points whose bound no longer rules out a change of cluster.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from trajkit.models.pca import group_indices_by_run
from trajkit.models.pools import Pool, filter_to_pools, project_batches, search, seeds
from trajkit.operators.relational import collect_in_pages
from trajkit.sources.scratch import release_materialized, materialize
from trajkit.sources.tables import create_small_dataframe

# Clustering converges within a few dozen passes. A run that reaches this limit is oscillating.
MAX_PASSES = 1000
# A run has converged when at most this fraction of its pool is closer to another cluster's mean.
SETTLED_SHARE = 0.04

# Limits the data sent to tasks and collected per pass: 64 runs of 500 centroids in 32 dimensions take 8 MB.
_DIMENSIONS_PER_PAGE = 64 * 32
_MIN_FILLED_SHARE = 0.9
# Points are stored in packed blocks, because writing one row per point would cost more than the searches it avoids.
_BLOCK_BYTES = 16 * 2**10
_ASSIGNMENTS = (
    "run_id bigint, feature_id bigint, is_human boolean, cluster_id int, clusters int"
)


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge, so there are no stable clusters to compute metrics on."""


@dataclass(frozen=True)
class Clustering:
    """K-means state for one run: its ``centres`` and the largest centroid ``shift`` in the last update."""

    seeds: np.ndarray
    centres: np.ndarray
    shift: float = 0.0
    filled_share: float = 0.0

    @property
    def member(self) -> np.dtype:
        state_fields = [
            ("cluster", "<i4"),
            ("previous", "<i4"),
            ("bound", "<f8"),
            ("point", "<f8", self.centres.shape[1:]),
        ]
        return np.dtype(
            [("feature_id", "<i8"), ("is_human", "?"), *state_fields], align=True
        )

    def unassigned(self, points: np.ndarray) -> np.ndarray:
        members = np.zeros(len(points), self.member)
        members["point"], members["cluster"] = points, -1
        return members

    def reassign(self, members: np.ndarray) -> int:
        """Update cluster assignments and bounds in place, and return the number of members that needed a search."""
        members["previous"] = members["cluster"]
        members["bound"] -= self.shift
        assigned_distance = np.linalg.norm(
            members["point"] - self.centres[members["cluster"]], axis=1
        )
        # A margin of one grid step ensures that ties and rounding errors are resolved by the search.
        to_search = np.flatnonzero(assigned_distance + 1 >= members["bound"])
        members["cluster"][to_search], _, second_nearest_sq_dist = search(
            members["point"][to_search], self.centres
        )
        members["bound"][to_search] = np.sqrt(second_nearest_sq_dist)
        return len(to_search)

    def advanced(
        self, clusters: np.ndarray, sizes: np.ndarray, sums: np.ndarray
    ) -> "Clustering":
        """Return a copy with the centroids moved to the cluster means. Empty clusters are reset to their seeds."""
        means = self.seeds.copy()
        means[clusters] = np.rint(sums[:, : means.shape[1]] / sizes[:, None])
        shift = np.linalg.norm(means - self.centres, axis=1).max()
        return replace(
            self, centres=means, shift=shift, filled_share=len(clusters) / len(means)
        )


def _pack_member_blocks(run_id: int, members: np.ndarray) -> dict:
    blocks = [
        block.tobytes()
        for block in np.array_split(members, members.nbytes // _BLOCK_BYTES + 1)
    ]
    return {
        "run_id": np.full(len(blocks), run_id),
        "members": pa.array(blocks, pa.binary()),
    }


def _unpack_members(
    batches: Iterator[pa.RecordBatch], runs: dict[int, Clustering]
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for run_id, indices in group_indices_by_run(batch).items():
            yield run_id, np.frombuffer(
                bytearray().join(batch["members"].take(indices).to_pylist()),
                runs[run_id].member,
            )


def _select_member_blocks(state: DataFrame, runs: dict[int, Clustering]) -> DataFrame:
    return state.filter(isnotnull("members") & col("run_id").isin(*runs)).select(
        "run_id", "members"
    )


def _init_state(
    vectors: DataFrame, pools: dict[int, Pool], runs: dict[int, Clustering]
) -> DataFrame:
    def init_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run_id, ids, points in project_batches(batches, pools):
            members = runs[run_id].unassigned(points)
            members["feature_id"], members["is_human"] = (
                ids["feature_id"],
                ids["run_id"].is_null(),
            )
            yield pa.record_batch(_pack_member_blocks(run_id, members))

    return filter_to_pools(vectors, pools).mapInArrow(
        init_members, "run_id bigint, members binary"
    )


def _update_state(state: DataFrame, runs: dict[int, Clustering]) -> DataFrame:
    """Return the reassigned ``members``, plus extra rows with each task's partial ``sums`` per ``cluster``.

    Each ``sums`` array holds the cluster size, the number of newly assigned points, and the coordinate sums.
    """

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {
            run_id: np.zeros(np.add(run.centres.shape, (0, 2)), np.int64)
            for run_id, run in runs.items()
        }
        arrow_schema = pa.schema(
            dict(
                run_id=pa.int64(),
                members=pa.binary(),
                cluster=pa.int64(),
                sums=pa.list_(pa.int64()),
            )
        )
        for run_id, members in _unpack_members(batches, runs):
            runs[run_id].reassign(members)
            clusters, sums = members["cluster"], totals[run_id]
            for column, values in enumerate(
                [None, clusters != members["previous"], *members["point"].T]
            ):
                sums[:, column] += np.bincount(clusters, values, len(sums)).astype(
                    np.int64
                )
            blocks = _pack_member_blocks(run_id, members)
            yield pa.record_batch(
                dict.fromkeys(arrow_schema.names, [None] * len(blocks["run_id"]))
                | blocks,
                arrow_schema,
            )
        for run_id, sums in totals.items():
            rows = [
                {"run_id": run_id, "cluster": cluster, "sums": sums[cluster]}
                for cluster in np.flatnonzero(sums[:, 0])
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    schema = "run_id bigint, members binary, cluster bigint, sums array<bigint>"
    return materialize(
        _select_member_blocks(state, runs).mapInArrow(assign_clusters, schema)
    )


def _collect_cluster_sums(
    state: DataFrame, width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Collect each run's non-empty clusters and their sums, aggregated across all tasks."""
    elementwise_sum = expr(
        f"array({', '.join(f'zeroifnull(sum(get(sums, {column})))' for column in range(width))})"
    )
    totals = (
        state.filter(isnotnull("cluster"))
        .groupBy("run_id", "cluster")
        .agg(elementwise_sum.alias("sums"))
    )
    (batch,) = totals.toArrow().combine_chunks().to_batches()
    clusters = batch["cluster"].to_numpy()
    sums = batch["sums"].flatten().to_numpy().reshape(-1, width)
    return (
        (run_id, clusters[indices], sums[indices])
        for run_id, indices in group_indices_by_run(batch).items()
    )


def _extract_assignments(
    state: DataFrame, pools: dict[int, Pool], runs: dict[int, Clustering]
) -> DataFrame:
    """Return the assignments from before the last pass, since those are the ones it verified as converged."""

    def unpack_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for run_id, members in _unpack_members(batches, runs):
            yield pa.record_batch(
                {
                    "run_id": np.full(len(members), run_id),
                    "feature_id": members["feature_id"],
                    "is_human": members["is_human"],
                    "cluster_id": members["previous"],
                    "clusters": np.full(len(members), pools[run_id].k, np.int32),
                }
            )

    return _select_member_blocks(state, runs).mapInArrow(
        unpack_assignments, _ASSIGNMENTS
    )


def _run_until_converged(
    vectors: DataFrame, pools: dict[int, Pool]
) -> Iterator[DataFrame]:
    """Yield assignments as runs converge. Each run stops independently, so other runs cannot affect its result."""
    active = {
        run_id: Clustering(points, points)
        for run_id, points in seeds(vectors, pools).items()
    }
    state = _init_state(vectors, pools, active)
    stale_states = []
    for _ in range(MAX_PASSES):
        state, runs, active, converged = _update_state(state, active), active, {}, {}
        release_materialized(*stale_states)
        for run_id, clusters, totals in _collect_cluster_sums(
            state, 2 + max(run.centres.shape[1] for run in runs.values())
        ):
            run, sizes, reassigned, sums = (
                runs[run_id],
                totals[:, 0],
                totals[:, 1],
                totals[:, 2:],
            )
            if (
                reassigned.sum() <= SETTLED_SHARE * sizes.sum()
                and run.filled_share >= _MIN_FILLED_SHARE
            ):
                converged[run_id] = run
            else:
                active[run_id] = run.advanced(clusters, sizes, sums)
        if converged:
            yield _extract_assignments(state, pools, converged)
        if not active:
            return
        stale_states = [] if converged else [state]
    raise ConvergenceError(
        f"The clusters of runs {sorted(active)} had not settled after {MAX_PASSES} passes."
    )


def cluster_pools(
    vectors: DataFrame, projections: DataFrame, dimensions: int
) -> DataFrame:
    """Return one row per run and pool vector, with ``is_human``, ``cluster_id`` and the run's number of ``clusters``.

    Each run gets one cluster per ten vectors on its smaller side (human or generated). The result is empty if there
    are no human vectors.
    """
    assignments = [create_small_dataframe(vectors.sparkSession, [], _ASSIGNMENTS)]
    runs_per_page = max(1, _DIMENSIONS_PER_PAGE // dimensions)
    for page in collect_in_pages(
        projections.filter(col("human_size") > 0), "run_id", runs_per_page
    ):
        assignments += _run_until_converged(
            vectors, {projection.run_id: Pool.of(projection) for projection in page}
        )
    return functools.reduce(DataFrame.unionByName, assignments)
