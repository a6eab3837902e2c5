"""MAUVE: similarity between each run's generations and held-out human text, computed from feature vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    exists,
    forall,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    transform,
)

from trajkit.functions.divergence import area_under_curve, divergence_frontier, shares
from trajkit.functions.numeric import is_finite, or_zero
from trajkit.operators.relational import with_columns_evaluated_once

DIMENSIONS = 32
SIGN_DIMENSIONS = 6


def select_valid_vectors(
    features: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return complete, finite, non-zero vectors, deduplicated by ``feature_id``. A null ``run_id`` marks human text."""
    is_valid = forall("features", is_finite) & exists(
        "features", lambda value: value != 0
    )
    return (
        features.filter((size("features") == dimensions) & is_valid)
        .select("feature_id", "run_id", "features")
        .dropDuplicates(["feature_id"])
    )


def sign_histograms(vectors: DataFrame, dimensions: int = SIGN_DIMENSIONS) -> DataFrame:
    """Build human and model histograms per run, binning vectors by the signs of their leading dimensions.

    Unlike clusters, these bins are fixed across runs and days, so the resulting curves are comparable.
    """
    bin_id = sum(
        (col("features")[dim] > 0).cast("int") * 2**dim for dim in range(dimensions)
    ).alias("cell")
    bins = range(2**dimensions)
    human_counts = dict(
        vectors.filter(col("run_id").isNull()).groupBy(bin_id).count().collect()
    )
    counts_by_bin = map_from_entries(collect_list(struct("cell", "count")))
    run_counts = (
        vectors.filter(col("run_id").isNotNull() & lit(bool(human_counts)))
        .groupBy("run_id", bin_id)
        .count()
        .groupBy("run_id")
        .agg(F.sum("count").alias("num_generations"), counts_by_bin.alias("by_cell"))
    )
    all_bin_ids = sequence(lit(0), lit(bins[-1]))
    return run_counts.select(
        "run_id",
        lit(sum(human_counts.values())).cast("long").alias("num_references"),
        "num_generations",
        lit([human_counts.get(i, 0) for i in bins])
        .cast("array<bigint>")
        .alias("human_counts"),
        transform(all_bin_ids, lambda i: or_zero(col("by_cell")[i])).alias(
            "model_counts"
        ),
    )


def cluster_histograms(assignments: DataFrame) -> DataFrame:
    """Build human and model histograms over each run's clusters, including empty clusters."""
    cluster_counts = assignments.groupBy("run_id", "clusters", "cluster_id").agg(
        count_if("is_human").alias("human"), count_if(~col("is_human")).alias("model")
    )
    run_counts = cluster_counts.groupBy("run_id", "clusters").agg(
        F.sum("human").alias("num_references"),
        F.sum("model").alias("num_generations"),
        map_from_entries(
            collect_list(struct("cluster_id", struct("human", "model")))
        ).alias("by_cluster"),
    )
    ordered_counts = transform(
        sequence(lit(0), col("clusters") - 1), lambda i: col("by_cluster")[i]
    )
    count_cols = (
        transform(ordered_counts[side], or_zero).alias(f"{side}_counts")
        for side in ("human", "model")
    )
    return run_counts.select("run_id", "num_references", "num_generations", *count_cols)


def with_mauve(histograms: DataFrame) -> DataFrame:
    """Add the ``points`` of each run's divergence frontier and ``mauve``, the area under it."""
    normalized = with_columns_evaluated_once(
        histograms,
        _human=shares(col("human_counts"), col("num_references")),
        _model=shares(col("model_counts"), col("num_generations")),
    )
    frontiers = normalized.select(
        *histograms.columns,
        divergence_frontier(col("_human"), col("_model")).alias("points"),
    )
    return frontiers.withColumn("mauve", area_under_curve(col("points")))
