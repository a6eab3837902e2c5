"""The MAUVE pipeline: encode texts, project with PCA, cluster with k-means and compare histograms."""

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, size
from pyspark.sql.types import ArrayType, DoubleType

from trajkit.models.kmeans import cluster_pools
from trajkit.models.pca import fit_projections
from trajkit.operators.mauve import (
    DIMENSIONS,
    cluster_histograms,
    select_valid_vectors,
    with_mauve,
)
from trajkit.operators.relational import repartition_by_keys
from trajkit.sources.scratch import materialize


def quantise_features(
    features: DataFrame, out_dir: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Cluster each run's vectors together with the human vectors, saving the projections under ``out_dir``."""
    vectors = materialize(select_valid_vectors(features, dimensions))
    return cluster_pools(
        vectors, fit_projections(vectors, f"{out_dir}/projections"), dimensions
    )


def measure_mauve(
    features: DataFrame, out_dir: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return each run's model and human cluster histograms and their ``mauve`` score (1 if indistinguishable)."""
    return with_mauve(
        cluster_histograms(quantise_features(features, out_dir, dimensions))
    ).drop("points")


def measure_mauve_from_texts(
    texts: DataFrame,
    human_texts: DataFrame,
    load_encoder: Callable[[], Callable[[np.ndarray], np.ndarray]],
    out_dir: str,
    batch_size: int = 256,
) -> DataFrame:
    """Encode each run's ``texts`` and the ``human_texts``, then compute MAUVE. ``width`` is the embedding dimension.

    ``load_encoder`` runs once per Python worker and returns a function that maps an array of at most ``batch_size``
    replies to a matrix with one row per reply and any number of columns.
    """
    replies = texts.select("run_id", "pair_id", "gen_id", "reply").unionByName(
        human_texts.select("pair_id", "reply"), True
    )
    encode_udf = predict_batch_udf(
        load_encoder, return_type=ArrayType(DoubleType()), batch_size=batch_size
    )
    features = materialize(
        repartition_by_keys(replies, "pair_id", "gen_id")
        .select("run_id", encode_udf("reply").alias("features"))
        .withColumn("feature_id", monotonically_increasing_id())
    )
    dimensions = features.select(F.max(size("features"))).first()[0] or 1
    scores = measure_mauve(features, out_dir, dimensions)
    return scores.select(
        "run_id", lit(dimensions).alias("width"), *scores.drop("run_id").columns
    )
