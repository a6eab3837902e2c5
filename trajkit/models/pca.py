"""PCA of each run's pool: the run's own feature vectors plus all human vectors, L2-normalized.

Each task reduces its vectors to a count, a mean and a scatter matrix per ``run_id``, and these are merged by a
two-level tree reduction. The human vectors are therefore read once, regardless of the number of runs.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from trajkit.operators.relational import tree_reduce_by_key
from trajkit.sources.scratch import materialize
from trajkit.sources.tables import save_table

EXPLAINED_VARIANCE = 0.9

# Unit vectors whose variance is below this differ only by floating-point error.
_VARIANCE_EPSILON = 1e-24

_VECTOR_TYPE = pa.list_(pa.float64())
_MOMENTS_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "size": pa.int64(),
        "mean": _VECTOR_TYPE,
        "scatter": _VECTOR_TYPE,
    }
)
_PROJECTION_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "pool_size": pa.int64(),
        "human_size": pa.int64(),
        "mean": _VECTOR_TYPE,
        "deviation": pa.float64(),
        "components": pa.list_(_VECTOR_TYPE),
        "variance_share": _VECTOR_TYPE,
        "cumulative_share": _VECTOR_TYPE,
    }
)


def to_unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    """Return the ``features`` of a batch as a matrix with L2-normalized rows."""
    matrix = (
        batch["features"]
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(batch.num_rows, -1)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def group_indices_by_run(batch: pa.RecordBatch) -> dict[int | None, np.ndarray]:
    """Map each ``run_id`` in a batch to its row indices. Human vectors are keyed by None."""
    run_ids = batch["run_id"].dictionary_encode(null_encoding="encode")
    codes = run_ids.indices.to_numpy()
    groups = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    return dict(zip(run_ids.dictionary.to_pylist(), groups))


@dataclass(frozen=True)
class _Moments:
    size: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "_Moments":
        mean = vectors.mean(axis=0)
        centred = vectors - mean
        return cls(len(vectors), mean, centred.T @ centred)

    @classmethod
    def from_row(cls, row) -> "_Moments":
        return cls(
            row["size"],
            np.array(row["mean"]),
            np.reshape(row["scatter"], (len(row["mean"]), -1)),
        )

    def to_row(self, run_id: int | None) -> dict:
        return {
            "run_id": run_id,
            "size": self.size,
            "mean": self.mean,
            "scatter": self.scatter.ravel(),
        }

    def merge(self, other: "_Moments | None") -> "_Moments":
        """Merge using the Chan-Golub-LeVeque pairwise update, which is numerically stable for near-identical vectors."""
        if other is None:
            return self
        size = self.size + other.size
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.size * other.size / size)
        return _Moments(
            size,
            self.mean + delta * (other.size / size),
            self.scatter + other.scatter + between_scatter,
        )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments_by_run = {}
    for batch in batches:
        vectors = to_unit_vectors(batch)
        for run_id, rows in group_indices_by_run(batch).items():
            moments_by_run[run_id] = _Moments.of(vectors[rows]).merge(
                moments_by_run.get(run_id)
            )
    yield pa.RecordBatch.from_pylist(
        [moments.to_row(run_id) for run_id, moments in moments_by_run.items()],
        _MOMENTS_SCHEMA,
    )


def _merge_moments(parts: pa.Table) -> pa.Table:
    rows = parts.to_pylist()
    total = functools.reduce(_Moments.merge, map(_Moments.from_row, rows))
    return pa.Table.from_pylist([total.to_row(rows[0]["run_id"])], _MOMENTS_SCHEMA)


def _compute_principal_components(pool: _Moments, explained_variance: float) -> dict:
    eigenvalues, eigenvectors = np.linalg.eigh(pool.scatter)
    variance_ratios = eigenvalues[::-1].clip(min=0) / eigenvalues.clip(min=0).sum()
    cumulative = variance_ratios.cumsum()
    num_components = np.searchsorted(cumulative, explained_variance - 1e-12) + 1
    return {
        "mean": pool.mean,
        "deviation": np.sqrt(pool.scatter.trace() / pool.size),
        "components": list(eigenvectors.T[::-1][:num_components].copy()),
        "variance_share": variance_ratios[:num_components],
        "cumulative_share": cumulative[:num_components],
    }


def fit_projections(
    vectors: DataFrame, path: str, explained_variance: float = EXPLAINED_VARIANCE
) -> DataFrame:
    """Save and return, per run, the pool's ``mean`` and the ``components`` needed to reach ``explained_variance``.

    Runs whose pool has zero variance are omitted.
    """
    partial_moments = vectors.select("run_id", "features").mapInArrow(
        _compute_partition_moments, from_arrow_schema(_MOMENTS_SCHEMA)
    )
    moments = materialize(tree_reduce_by_key(partial_moments, "run_id", _merge_moments))
    human_rows = moments.where(col("run_id").isNull()).collect()
    human_moments = _Moments.from_row(human_rows[0]) if human_rows else None

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            pool = _Moments.from_row(row).merge(human_moments)
            if pool.scatter.trace() > _VARIANCE_EPSILON * pool.size:
                sizes = {
                    "run_id": row["run_id"],
                    "pool_size": pool.size,
                    "human_size": pool.size - row["size"],
                }
                yield pa.RecordBatch.from_pylist(
                    [sizes | _compute_principal_components(pool, explained_variance)],
                    _PROJECTION_SCHEMA,
                )

    return save_table(
        moments.dropna(subset="run_id").mapInArrow(
            decompose, from_arrow_schema(_PROJECTION_SCHEMA)
        ),
        path,
    )
