"""PCA whitening: centre vectors, project them onto their principal components, and scale each to unit variance.

The covariance matrix is never formed, because squaring halves the precision of low-variance components. Instead, this
uses tall-skinny QR (TSQR; Demmel et al., 2012): each task reduces its centred rows to a triangular R factor, and a tree
reduction merges the factors. Only the final factor, a square matrix sized by the vector dimension, is collected to the
driver. It has the same singular values and right singular vectors as the full centred matrix.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    spark_partition_id,
    when,
)

from trajkit.llm.bidiagonal import truncated_svd
from trajkit.llm.steps import limit_arrow_batch_size
from trajkit.llm.vectors import to_list_array, to_padded_matrix, is_finite

FACTORS_PER_MERGE = 16

# A standard deviation below this fraction of the first component's is rounding error, which whitening would amplify.
_LEAST_SPREAD = 1e-11


def _select_finite_vectors(df: DataFrame, vector: Column | str) -> DataFrame:
    limit_arrow_batch_size(df.sparkSession)
    return (
        df.select(vector)
        .toDF("vector")
        .select(col("vector").cast("array<double>"))
        .filter(is_finite("vector"))
    )


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, int, np.ndarray]:
    """Return the vector count, the number of partitions, and the mean vector up to rounding error."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.append(len(batch), to_padded_matrix(batch["vector"]).sum(axis=0))
            yield pa.record_batch(
                {
                    "place": range(len(sums)),
                    "sum": sums,
                    "task": batch["task"].take([0] * len(sums)),
                }
            )

    partials = vectors.withColumn("task", spark_partition_id()).mapInArrow(
        sum_batches, "place long, sum double, task int"
    )
    totals = (
        partials.groupBy("place")
        .agg(F.sum("sum").alias("sum"), F.max("task").alias("task"))
        .toArrow()
    )
    if not len(totals):
        return 0, 0, np.empty(0)
    count, *sums = totals.sort_by("place")["sum"].to_pylist()
    return int(count), max(totals["task"].to_pylist()) + 1, np.array(sums) / count


def _incremental_qr(blocks: Iterable[np.ndarray], width: int) -> bytes:
    """Return the serialised QR factor ``R`` of the vertically stacked blocks, holding one block in memory at a time."""
    r_factor = np.zeros((0, width))
    for block in blocks:
        r_factor = np.linalg.qr(np.vstack([r_factor, block]), mode="r")
    return r_factor.tobytes()


def _compute_r_factor(
    vectors: DataFrame, centre: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Return the square ``R`` factor of the vectors minus ``centre``, with a column of ones prepended."""
    width = len(centre) + 1
    schema = "lot long, triangle binary"

    def factorise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            np.insert(
                to_padded_matrix(batch["vector"], len(centre)) - centre, 0, 1, axis=1
            )
            for batch in batches
        )
        yield pa.record_batch({"triangle": [_incremental_qr(blocks, width)]})

    def merge_factors(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            np.frombuffer(blob.as_buffer()).reshape(-1, width)
            for batch in batches
            for blob in batch["triangle"]
        )
        yield pa.record_batch(
            {"lot": [key[0].as_py()], "triangle": [_incremental_qr(blocks, width)]}
        )

    factors = vectors.mapInArrow(factorise_partition, "triangle binary").withColumn(
        "lot", spark_partition_id().cast("long")
    )
    tree_depth = max(1, math.ceil(math.log(num_partitions, FACTORS_PER_MERGE)))
    for level in reversed(range(tree_depth)):
        factors = factors.withColumn("lot", col("lot") % FACTORS_PER_MERGE**level)
        factors = factors.groupBy("lot").applyInArrow(merge_factors, schema)
    (final_row,) = factors.collect()
    r_factor = np.frombuffer(final_row.triangle).reshape(-1, width)
    return np.pad(r_factor, [(0, width - len(r_factor)), (0, 0)])


@dataclass(frozen=True)
class Spread:
    """Summary statistics of ``count`` vectors, with mean ``centre + remainder`` and covariance ``root.T @ root``.

    The mean is stored in two parts because a single double is not precise enough for vectors far from the origin.
    """

    count: int
    centre: np.ndarray
    remainder: np.ndarray
    root: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, vector: Column | str) -> "Spread":
        """Compute the mean and population covariance of all finite vectors in two passes."""
        vectors = _select_finite_vectors(df, vector)
        count, num_partitions, centre = _compute_vector_stats(vectors)
        if not len(centre):
            return cls(count, centre, centre, np.empty((0, 0)))
        # QR orthogonalises the other columns against the column of ones, which removes the residual mean.
        r_factor = _compute_r_factor(vectors, centre, num_partitions)
        return cls(
            count,
            centre,
            r_factor[0, 1:] / r_factor[0, 0],
            r_factor[1:, 1:] / math.sqrt(count),
        )

    def identity_error(self) -> float:
        """Return the maximum absolute difference between the covariance matrix and the identity."""
        return float(
            np.abs(self.root.T @ self.root - np.eye(len(self.root))).max(initial=0)
        )


@dataclass(frozen=True)
class Whitening:
    """PCA whitening model: unit-length ``components`` as rows, by descending variance, and their standard ``deviations``."""

    spread: Spread
    components: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        vector: Column | str = "embedding",
        max_components: int | None = None,
    ) -> "Whitening":
        """Fit on all non-null vectors that have no null or non-finite elements. Rows are not deduplicated.

        Shorter and empty vectors are zero-padded. Zero-variance directions cannot be whitened and are dropped, so
        empty input or fewer than two distinct vectors gives no components. Tied variances get an arbitrary orthonormal
        basis. Each component's largest-magnitude entry is positive. Other columns are ignored.
        """
        stats = Spread.of(df, vector)
        num_components = len(stats.root) if max_components is None else max_components
        deviations, components = truncated_svd(
            stats.root, num_components, _LEAST_SPREAD
        )
        signs = np.where(
            components.max(axis=1, initial=0) < -components.min(axis=1, initial=0),
            -1,
            1,
        )
        return cls(stats, components * signs[:, None], deviations)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return (self.deviations / np.hypot.reduce(self.spread.root, axis=None)) ** 2

    def whitened(self, vector: Column | str) -> Column:
        """Return the whitened vector, with one value per component, or null if the input is null or non-finite.

        Elements beyond the fitted dimension are ignored.
        """
        centre = self.spread.centre
        remainder = self.spread.remainder
        projection = self.components.T / self.deviations

        def project(vectors: pa.Array) -> pa.Array:
            return to_list_array(
                (
                    to_padded_matrix(vectors, len(centre))[:, : len(centre)]
                    - centre
                    - remainder
                )
                @ projection
            )

        vector_col = coalesce(vector).cast("array<double>")
        finite_or_empty = when(is_finite(vector_col), vector_col).otherwise(array())
        return when(
            is_finite(vector_col), arrow_udf(project, "array<double>")(finite_or_empty)
        )
