"""Root page over all M-trees: bounding balls used to route each query only to regions that may improve its results.

Distances are defined as in ``mtree``, with every vector augmented to the maximum norm in the whole table.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from trajkit.llm.arrays import groups, sizes_to_offsets
from trajkit.llm.mtree import TOLERANCE, augment_to_norm, nearest_centres, squared_norms
from trajkit.llm.vectors import to_padded_matrix

ASSIGNMENT_SCHEMA = "region int, distance double"

_REFINEMENT_STEPS = 3
_ROWS_PER_SLICE = 1024


def _farthest_first_traversal(points: np.ndarray, count: int) -> np.ndarray:
    """Repeatedly select the point farthest from those already selected (Gonzalez, 1985) to keep covering radii small."""
    selected = [0]
    min_sq_dists = np.full(len(points), np.inf)
    sq_norms = squared_norms(points)
    while len(selected) < min(count, len(points)):
        min_sq_dists = np.minimum(
            min_sq_dists,
            sq_norms + sq_norms[selected[-1]] - 2 * (points @ points[selected[-1]]),
        )
        selected.append(min_sq_dists.argmax())
    return points[selected]


@dataclass(frozen=True)
class RootPage:
    """Region ``centres`` and their covering ``radii``. An empty region has radius ``-inf``."""

    length: float
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_norm: float, regions: int) -> "RootPage":
        """Fit up to ``regions`` initially empty regions. The sample affects pruning efficiency, never search results."""
        points = augment_to_norm(
            sample if len(sample) else np.zeros((1, sample.shape[1])), max_norm
        )
        centres = _farthest_first_traversal(points, regions)
        for _ in range(_REFINEMENT_STEPS):
            centres = np.array(
                [
                    points[members].mean(axis=0)
                    for _, members in groups(nearest_centres(points, centres))
                ]
            )
        return cls(max_norm, centres, np.full(len(centres), -np.inf))

    def covering(self, radius_by_region: dict[int, float]) -> "RootPage":
        radii = [
            radius_by_region.get(region, -np.inf) for region in range(len(self.centres))
        ]
        return RootPage(self.length, self.centres, np.array(radii))

    def _slices(self, vectors: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        dim = self.centres.shape[1] - 1
        for start in range(0, len(vectors), _ROWS_PER_SLICE):
            rows = slice(start, start + _ROWS_PER_SLICE)
            yield rows, to_padded_matrix(vectors[rows], dim)[:, :dim].astype(float)

    def _distances(self, points: np.ndarray) -> np.ndarray:
        products = points @ self.centres[:, : points.shape[1]].T
        return np.sqrt(
            np.maximum(
                squared_norms(points)[:, None]
                + squared_norms(self.centres)
                - 2 * products,
                0,
            )
        )

    def _stretch(self, queries: np.ndarray) -> np.ndarray:
        return self.length / np.sqrt(np.maximum(squared_norms(queries), 1))

    def places(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's nearest ``region`` and its ``distance`` from that region's centre."""
        centre_dists = (
            self._distances(augment_to_norm(matrix, self.length))
            for _, matrix in self._slices(vectors)
        )
        region, distance = map(
            np.concatenate,
            zip(*((dist.argmin(axis=1), dist.min(axis=1)) for dist in centre_dists)),
        )
        return pa.StructArray.from_arrays(
            [region.astype(np.int32), distance], ["region", "distance"]
        )

    def homes(self, queries: pa.Array) -> pa.Array:
        """Return the nearest non-empty region for each query."""
        centre_dists = (
            self._distances(matrix * self._stretch(matrix)[:, None])
            for _, matrix in self._slices(queries)
        )
        nearest_regions = [
            np.where(self.radii >= 0, dist, np.inf).argmin(axis=1)
            for dist in centre_dists
        ]
        return pa.array(np.concatenate(nearest_regions), pa.int32())

    def within_reach(self, queries: pa.Array, min_scores: pa.Array) -> pa.Array:
        """Return, per query, the regions where a vector may reach its minimum score. A null minimum prunes nothing."""
        min_scores = (
            min_scores.cast(pa.float64(), safe=False).fill_null(np.nan).to_numpy()
        )
        region_lists = []
        for rows, matrix in self._slices(queries):
            scale = self._stretch(matrix)
            points = matrix * scale[:, None]
            query_radii = np.sqrt(
                np.maximum(
                    self.length**2
                    + squared_norms(points)
                    - 2 * scale * min_scores[rows],
                    0,
                )
            )
            query_radii = (
                np.nan_to_num(query_radii, nan=2 * self.length)
                + TOLERANCE * self.length
            )
            overlaps = self._distances(points) - self.radii <= query_radii[:, None]
            offsets = sizes_to_offsets(overlaps.sum(axis=1)).astype(np.int32)
            region_lists.append(
                pa.ListArray.from_arrays(
                    offsets, np.nonzero(overlaps)[1].astype(np.int32)
                )
            )
        return pa.concat_arrays(region_lists)
