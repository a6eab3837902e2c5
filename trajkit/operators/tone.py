"""Informality metrics for generations, based on a formality classifier's top labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, when

from trajkit.functions.keys import is_sampled
from trajkit.functions.numeric import is_finite, or_zero
from trajkit.functions.text import is_informal_label

HELD_OUT_FRACTION = 0.25


def informality(texts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute each run's mean informal-tone probability and its counts of rated and unrated texts."""
    label = col("tone_label")
    confidence = col("score")
    informal_probs = (
        predictions.filter(label.isNotNull() & is_finite(confidence))
        .select(
            "gen_id",
            when(is_informal_label(label), confidence)
            .otherwise(1 - confidence)
            .alias("informal"),
        )
        .dropDuplicates(["gen_id"])
    )
    return (
        texts.join(informal_probs, "gen_id", "left")
        .groupBy("run_id")
        .agg(
            count("informal").alias("num_texts"),
            count_if(col("informal").isNull()).alias("unrated"),
            or_zero(avg("informal")).alias("mean_informal_prob"),
        )
    )


def build_tone_examples(
    generations: DataFrame,
    predictions: DataFrame,
    held_out_fraction: float = HELD_OUT_FRACTION,
) -> DataFrame:
    """Deduplicate generations and add the ``is_informal`` label (null if unlabelled) and a ``held_out`` flag."""
    labels = predictions.select(
        "gen_id", is_informal_label(col("tone_label")).alias("is_informal")
    )
    return (
        generations.select("gen_id", "reply")
        .dropDuplicates(["gen_id"])
        .join(labels.dropDuplicates(["gen_id"]), "gen_id", "left")
        .withColumn("held_out", is_sampled("gen_id", held_out_fraction))
    )
