"""Plan sequence packing from the length histogram alone (based on Krell et al., 2021).

A pattern lists the piece lengths packed into one sequence, and a plan maps each pattern to its repeat count. The cost
depends only on the sequence capacity, not on the number of pieces.
"""

import bisect
from collections import Counter, defaultdict

import numpy as np

Pattern = tuple[int, ...]

_GROWTH_STEPS = 24
_GRADIENT_STEPS = 150


def _coverage(patterns: np.ndarray, repeats: np.ndarray, size: int) -> np.ndarray:
    """Count the pieces of each length the patterns use. Each pattern is a column of three lengths, padded with 0."""
    return sum(np.bincount(lengths, repeats, size) for lengths in patterns)


def _select_candidate_patterns(
    gains: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Scan all full patterns of up to three pieces and select, for each length, one that would reduce the error."""
    capacity, candidates = len(gains) - 1, set()
    # Randomise the selection; otherwise every length would be paired with the same second length.
    jitter = rng.random(2 * len(gains))
    for length in np.flatnonzero(gains > 0):
        space = capacity - length
        scores = (gains[length] + gains[: space + 1] + gains[space::-1]) * jitter[
            length : length + space + 1
        ]
        second_length = int(np.argmax(scores))
        if scores[second_length] > 0:
            candidates.add(
                tuple(
                    sorted((length, second_length, space - second_length), reverse=True)
                )
            )
    return np.array(sorted(candidates), np.int64).reshape(-1, 3).T


def _solve_nnls(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
):
    """Approximate the repeat counts by weighted non-negative least squares, using accelerated projected gradient."""
    step_sizes = 1 / (
        weights * _coverage(patterns, np.ones_like(repeats), len(histogram))
    )[patterns].sum(axis=0)
    lookahead = repeats
    for step in range(_GRADIENT_STEPS):
        gains = weights * (histogram - _coverage(patterns, lookahead, len(histogram)))
        previous = repeats
        repeats = np.maximum(lookahead + step_sizes * gains[patterns].sum(axis=0), 0)
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats


def fit_patterns(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return full patterns of up to three pieces and the fractional repeat counts that best fit the histogram.

    Solves non-negative least squares over all such patterns using a working set: patterns that would reduce the error
    are added, and those whose repeat count falls to zero are dropped. Errors are weighted by length, because a long
    leftover piece needs its own sequence while a short one fits anywhere.
    """
    weights = np.arange(len(histogram)) / len(histogram)
    usable = (histogram > 0) | (weights == 0)
    rng = np.random.default_rng(0)
    patterns = np.zeros((3, 0), np.int64)
    repeats = np.zeros(0)
    for _ in range(_GROWTH_STEPS):
        gains = np.where(
            usable,
            weights * (histogram - _coverage(patterns, repeats, len(histogram))),
            -np.inf,
        )
        patterns, inverse = np.unique(
            np.hstack([patterns, _select_candidate_patterns(gains, rng)]),
            axis=1,
            return_inverse=True,
        )
        repeats = np.bincount(
            inverse.ravel()[: len(repeats)], repeats, patterns.shape[1]
        ).astype(float)
        repeats = _solve_nnls(patterns, repeats, histogram, weights)
        patterns = patterns[:, repeats > 0]
        repeats = repeats[repeats > 0]
    return patterns, repeats


def best_fit_decreasing(histogram: np.ndarray) -> Counter[Pattern]:
    """Run best-fit decreasing bin packing, updating all sequences with the same pattern as one group."""
    capacity = len(histogram) - 1
    bins_by_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    bins_by_space[capacity].append(((), int(histogram.sum())))
    free_spaces = [capacity]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            space = free_spaces.pop(bisect.bisect_left(free_spaces, length))
            contents, num_bins = bins_by_space[space].pop()
            per_bin = min(space // length, remaining)
            num_used = min(num_bins, remaining // per_bin)
            remaining -= num_used * per_bin
            for pattern, count in (contents, num_bins - num_used), (
                contents + (length,) * per_bin,
                num_used,
            ):
                if count:
                    bins_by_space[capacity - sum(pattern)].append((pattern, count))
                    bisect.insort(free_spaces, capacity - sum(pattern))
    plan = Counter()
    for pattern, count in (
        group for groups in bins_by_space.values() for group in groups if group[0]
    ):
        plan[pattern] += count
    return plan


def plan_packing(histogram: np.ndarray) -> Counter[Pattern]:
    """Return a plan that packs exactly ``histogram[length]`` pieces of each length. The last index is the capacity.

    Fitted repeat counts are rounded and capped by the available pieces; the rest is packed with best-fit decreasing.
    """
    patterns, repeats = fit_patterns(histogram)
    remaining, plan = histogram.copy(), Counter()
    for index in np.argsort(-repeats, kind="stable"):
        pattern = tuple(length for length in patterns[:, index].tolist() if length)
        count = int(
            min(
                round(repeats[index]),
                *(remaining[length] // pattern.count(length) for length in pattern)
            )
        )
        plan[pattern] += count
        np.subtract.at(remaining, list(pattern), count)
    return plan + best_fit_decreasing(remaining)
