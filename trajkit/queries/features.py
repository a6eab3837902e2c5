"""Queries that measure the similarity of generated and human text from their feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, posexplode, posexplode_outer

from trajkit.models.pca import fit_projections
from trajkit.models.ready_made import TEXT_ENCODER, Network
from trajkit.operators.conversations import extract_human_replies
from trajkit.operators.mauve import sign_histograms, select_valid_vectors, with_mauve
from trajkit.operators.split import TEST, filter_split
from trajkit.plans.naturalness import (
    measure_mauve_from_texts,
    measure_mauve,
    quantise_features,
)
from trajkit.queries import inputs
from trajkit.sources.scratch import new_scratch_path
from trajkit.sources.tables import create_small_dataframe


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "text_features")


def feature_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the principal components that explain 90% of the variance of each run's vectors pooled with human ones."""
    projections = fit_projections(
        select_valid_vectors(_load_features(spark, data_dir)),
        new_scratch_path(spark, "projections"),
    )
    variance_shares = posexplode(
        arrays_zip("variance_share", "cumulative_share")
    ).alias("place", "shares")
    components = projections.select("run_id", "pool_size", variance_shares)
    return components.select(
        "run_id", (col("place") + 1).alias("component"), "pool_size", "shares.*"
    )


def feature_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-means cluster assignment of each generated and human vector per run."""
    return quantise_features(
        _load_features(spark, data_dir), new_scratch_path(spark, "clusters")
    ).drop("clusters")


def mauve_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one MAUVE score per run, along with the underlying cluster counts."""
    return measure_mauve(
        _load_features(spark, data_dir), new_scratch_path(spark, "mauve")
    )


def mauve_from_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAUVE per run from generations and held-out human replies; return no rows if the encoder is missing."""
    encoder = Network.find(
        inputs.table(spark, data_dir, "networks"), "features", TEXT_ENCODER
    )
    if encoder is None:
        counts_schema = "num_references long, num_generations long, human_counts array<long>, model_counts array<long>"
        return create_small_dataframe(
            spark, [], f"run_id long, width int, {counts_schema}, mauve double"
        )
    human_replies = filter_split(
        extract_human_replies(inputs.pairs(spark, data_dir)), TEST
    )
    return measure_mauve_from_texts(
        inputs.texts(spark, data_dir),
        human_replies,
        lambda: encoder.embed,
        new_scratch_path(spark, "mauve"),
    )


def mauve_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's divergence curve against human text over fixed histogram bins, and the area under it."""
    curves = with_mauve(
        sign_histograms(select_valid_vectors(_load_features(spark, data_dir)))
    )
    points = curves.select(
        "run_id", "mauve", posexplode_outer("points").alias("place", "point")
    )
    return points.select(
        "run_id", (col("place") + 1).alias("point_no"), "point.*", "mauve"
    )
