"""The divergence frontier between two histograms and the area under it (MAUVE; Pillutla et al., 2021)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    exp,
    least,
    lit,
    log,
    sequence,
    struct,
    transform,
    when,
    zip_with,
)

FRONTIER_POINTS = 25
SCALING_FACTOR = 5.0
# Keep mixture weights away from 0 and 1, where the KL divergence can be infinite.
WEIGHT_EPSILON = 1e-6


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _point(x: Column, y: Column) -> Column:
    return struct(x.alias("x"), y.alias("y"))


def _exp_neg_kl(p: Column, q: Column, p_weight: Column) -> Column:
    """Compute ``exp(-c KL(p || mixture))``, where the mixture is ``p_weight * p + (1 - p_weight) * q``."""
    terms = zip_with(
        p,
        q,
        lambda a, b: when(
            a > 0, a * log(a / (p_weight * a + (1 - p_weight) * b))
        ).otherwise(0.0),
    )
    return least(exp(-SCALING_FACTOR * _array_sum(terms)), lit(1.0))


def shares(counts: Column, total: Column) -> Column:
    """Normalize a histogram so that it sums to 1."""
    return transform(counts, lambda count: count / total)


def divergence_frontier(human_probs: Column, model_probs: Column) -> Column:
    """Return the ``(x, y)`` frontier points of two distributions, by increasing mixture weight of ``human_probs``."""

    def frontier_point(step: Column) -> Column:
        weight = WEIGHT_EPSILON + step * (
            (1 - 2 * WEIGHT_EPSILON) / (FRONTIER_POINTS - 1)
        )
        return _point(
            _exp_neg_kl(model_probs, human_probs, 1 - weight),
            _exp_neg_kl(human_probs, model_probs, weight),
        )

    return transform(sequence(lit(0), lit(FRONTIER_POINTS - 1)), frontier_point)


def area_under_curve(points: Column) -> Column:
    """Compute the area under the curve from (1, 0) through the points to (0, 1), using the trapezoidal rule."""
    segment_starts = array_prepend(points, _point(lit(1.0), lit(0.0)))
    segment_ends = array_append(points, _point(lit(0.0), lit(1.0)))
    area = _array_sum(
        zip_with(
            segment_starts, segment_ends, lambda a, b: (a.x - b.x) * (a.y + b.y) / 2
        )
    )
    return least(area, lit(1.0))
