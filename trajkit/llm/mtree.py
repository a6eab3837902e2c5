"""M-tree index (Ciaccia et al., 1997) for maximum inner product search over one shard of integer vectors.

The inner product is not a metric, so each vector is augmented with one coordinate that brings it to the maximum norm.
A larger product then means a smaller Euclidean distance. Distances are only used to prune; scores are exact integers.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from trajkit.llm.arrays import columns, groups, run_boundaries
from trajkit.llm.vectors import to_padded_matrix

ENTRY_SCHEMA = "page int, child int, radius double, parent_distance double, vec_id long, vector array<long>"
NO_CHILD = -1
# Pruning bounds are widened by this fraction of the vector norm, which far exceeds any rounding error.
TOLERANCE = 1e-6

_NO_SCORE = np.iinfo(np.int64).min + 1
_QUERIES_PER_BATCH = 256


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def augment_to_norm(vectors: np.ndarray, length: float) -> np.ndarray:
    """Append one coordinate to each vector so that its norm equals ``length``."""
    return np.column_stack(
        [vectors, np.sqrt(np.maximum(length**2 - squared_norms(vectors), 0))]
    )


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centres.T - squared_norms(centres) / 2, axis=1)


def _partition_points(
    points: np.ndarray, num_parts: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Cluster points by nearest centre. A cluster with nearly all points, as with duplicates, is split evenly."""
    labels = nearest_centres(
        points, points[rng.choice(len(points), num_parts, replace=False)]
    )
    labels = nearest_centres(
        points,
        np.array([points[indices].mean(axis=0) for _, indices in groups(labels)]),
    )
    for _, indices in groups(labels):
        yield from (
            np.array_split(indices, min(num_parts, len(indices)))
            if len(indices) > 0.9 * len(points)
            else [indices]
        )


def build_tree(rows: pa.Table, page_size: int) -> pa.Table:
    """Bulk-load ``vec_id`` and ``vector`` into pages and return one row per entry. Page 0 is the root.

    A routing entry is a vector whose ``radius`` covers every vector under its ``child`` page. Each entry stores its
    distance to the parent routing entry of its page.
    """
    rows = rows.sort_by("vec_id")
    vectors = to_padded_matrix(rows["vector"])
    points = augment_to_norm(vectors, np.sqrt(squared_norms(vectors).max()))
    rng, entries = np.random.default_rng(0), []
    pages = [(np.arange(len(points)), None)]
    for page, (members, parent) in enumerate(pages):
        entry_rows = members
        children = [NO_CHILD] * len(members)
        radii = [0.0] * len(members)
        if len(members) > page_size:
            entry_rows, children, radii = [], [], []
            for indices in _partition_points(
                points[members], min(page_size // 2, 2 * len(members) // page_size), rng
            ):
                cluster = points[members[indices]]
                centre = np.argmin(squared_norms(cluster - cluster.mean(axis=0)))
                entry_rows.append(members[indices[centre]])
                children.append(len(pages))
                radii.append(np.sqrt(squared_norms(cluster - cluster[centre]).max()))
                pages.append((members[indices], cluster[centre]))
        parent_dist = (
            np.zeros(len(entry_rows))
            if parent is None
            else np.sqrt(squared_norms(points[entry_rows] - parent))
        )
        entries.append(
            ([page] * len(entry_rows), children, radii, parent_dist, entry_rows)
        )
    page, child, radius, parent_dist, row_idx = map(np.concatenate, zip(*entries))
    arrays = [
        page.astype(np.int32),
        child.astype(np.int32),
        radius,
        parent_dist,
        *rows.take(row_idx).columns,
    ]
    return pa.table(
        arrays, ["page", "child", "radius", "parent_distance", *rows.column_names]
    )


class _QueryBatch:
    """Queries that traverse a tree together, each with its own top-k results and search radius."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        length: float,
    ):
        self.ids = ids
        self.vectors = vectors
        self.floors = min_scores
        self._length = length
        # Scaling a query to the common norm preserves its ranking and gives the tightest pruning bounds.
        self._stretch = length / np.sqrt(np.maximum(squared_norms(vectors), 1))
        self._squares = length**2 + self._stretch**2 * squared_norms(vectors)
        self.scores = np.full((len(ids), k), _NO_SCORE)
        self.found = np.zeros((len(ids), k), np.int64)
        self.reach = np.zeros(len(ids))
        self._shrink(np.arange(len(ids)))

    def distances(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.maximum(
                self._squares[query_idx, None]
                - 2 * self._stretch[query_idx, None] * scores,
                0,
            )
        )

    def _shrink(self, query_idx: np.ndarray) -> None:
        self.floors[query_idx] = np.maximum(
            self.floors[query_idx], self.scores[query_idx, -1]
        )
        self.reach[query_idx] = (
            self.distances(query_idx, self.floors[query_idx, None])[:, 0]
            + TOLERANCE * self._length
        )

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        can_improve = scores.max(axis=1) >= self.floors[query_idx]
        query_idx = query_idx[can_improve]
        scores = scores[can_improve]
        candidate_ids = np.hstack(
            [self.found[query_idx], np.broadcast_to(ids, scores.shape)]
        )
        scores = np.hstack([self.scores[query_idx], scores])
        top_k = np.lexsort((candidate_ids, -scores))[:, : self.scores.shape[1]]
        self.scores[query_idx], self.found[query_idx] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(candidate_ids, top_k, 1)
        self._shrink(query_idx)


class MTree:
    """An M-tree loaded from its entries. ``computed`` counts the inner products evaluated across all searches."""

    def __init__(self, entries: pa.Table):
        entries = entries.sort_by("page")
        self._child, self._radius, self._ids = columns(
            entries, "child", "radius", "vec_id"
        )
        self._parent_distance, page = columns(entries, "parent_distance", "page")
        self._page_bounds = run_boundaries(page)
        self._vectors = to_padded_matrix(entries["vector"])
        self._length = np.sqrt(squared_norms(self._vectors).max())
        self.computed = 0

    def search(self, queries: pa.Table, k: int, skip_own: bool) -> pa.Table:
        """Return the top ``k`` matches for each ``query_id`` and ``vector``. A non-null ``floor`` is a minimum score."""
        dim = self._vectors.shape[1]
        ids = queries["query_id"].to_numpy()
        vectors = to_padded_matrix(queries["vector"], dim)[:, :dim]
        min_scores = queries["floor"].fill_null(_NO_SCORE + 1).to_numpy()
        score_bound = self._length * np.sqrt(squared_norms(vectors).max())
        if score_bound >= 2**62:
            raise OverflowError(
                "The vectors are too long for 64-bit scores. Quantise them with a smaller scale."
            )
        # Multiplying doubles is much faster, and is exact as long as no sum can exceed 2^53.
        dtype = float if score_bound < 2**52 else np.int64
        entry_vectors = self._vectors.astype(dtype)
        results = []
        # Batch queries by their best root entry, since those in the same branch visit mostly the same pages.
        order = np.argsort(
            np.argmax(vectors @ self._vectors[: self._page_bounds[1]].T, axis=1),
            kind="stable",
        )
        for batch_idx in np.array_split(order, -(-len(order) // _QUERIES_PER_BATCH)):
            batch = _QueryBatch(
                ids[batch_idx],
                vectors[batch_idx].astype(dtype),
                min_scores[batch_idx],
                k,
                self._length,
            )
            self._best_first(batch, entry_vectors, skip_own)
            is_valid = batch.scores >= min_scores[batch_idx, None]
            results.append(
                (
                    np.repeat(batch.ids, is_valid.sum(axis=1)),
                    batch.found[is_valid],
                    batch.scores[is_valid],
                )
            )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    def _best_first(
        self, batch: _QueryBatch, entry_vectors: np.ndarray, skip_own: bool
    ) -> None:
        """Visit pages by ascending distance lower bound, each for the queries whose search radius still overlaps it."""
        queue = [(0.0, 0, np.arange(len(batch.ids)), np.zeros(len(batch.ids)))]
        while queue:
            _, page, query_idx, parent_dist = heapq.heappop(queue)
            entries = np.arange(self._page_bounds[page], self._page_bounds[page + 1])
            # Prune entries with the triangle inequality, using only distances that are already known.
            lower_bound = (
                np.abs(parent_dist[:, None] - self._parent_distance[entries])
                - self._radius[entries]
            )
            is_candidate = lower_bound <= batch.reach[query_idx, None]
            query_idx = query_idx[is_candidate.any(axis=1)]
            entries = entries[is_candidate.any(axis=0)]
            if not len(query_idx):
                continue
            scores = (batch.vectors[query_idx] @ entry_vectors[entries].T).astype(
                np.int64
            )
            self.computed += scores.size
            if self._child[entries[0]] == NO_CHILD:
                if skip_own:
                    scores[batch.ids[query_idx, None] == self._ids[entries]] = _NO_SCORE
                batch.offer(query_idx, self._ids[entries], scores)
                continue
            for entry, distance in zip(entries, batch.distances(query_idx, scores).T):
                lower_bound = distance - self._radius[entry]
                if (in_range := lower_bound <= batch.reach[query_idx]).any():
                    heapq.heappush(
                        queue,
                        (
                            lower_bound[in_range].min(),
                            self._child[entry],
                            query_idx[in_range],
                            distance[in_range],
                        ),
                    )
