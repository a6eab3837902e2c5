"""Scorers for the scoring jobs, backed by batch inference with a Python model or by a table of word weights."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode_outer, octet_length, size
from pyspark.sql.types import DoubleType

from trajkit.functions.logprobs import SCORING_CONTEXT
from trajkit.functions.numeric import or_zero, ratio
from trajkit.functions.text import first_words, null_to_empty, words
from trajkit.operators.skew import fits_broadcast, salted_join


@dataclass(frozen=True)
class BatchScorer:
    """Score texts in batches with any Python model, such as a neural reward model.

    ``load_model`` runs once per Python worker and returns a function that maps an array of at most ``batch_size``
    texts to one score per text. Texts are truncated to the first ``context`` words (no limit if None), and
    ``words_used`` reports the word count after truncation.
    """

    load_model: Callable[[], Callable[[np.ndarray], np.ndarray]]
    batch_size: int = 8
    context: int | None = SCORING_CONTEXT

    def score(self, texts_df: DataFrame) -> DataFrame:
        predict = predict_batch_udf(
            self.load_model, return_type=DoubleType(), batch_size=self.batch_size
        )
        input_df = texts_df.withColumn(
            "text",
            (
                null_to_empty("text")
                if self.context is None
                else first_words("text", self.context)
            ),
        )
        return input_df.withColumns(
            {"words_used": size(words("text")), "score": predict("text")}
        ).drop("text")


def is_small_vocabulary(weights_df: DataFrame) -> bool:
    """Check whether a vocabulary table is small enough to broadcast by measuring its size."""
    return fits_broadcast(weights_df, octet_length("word") + 48)


def join_vocabulary(
    df: DataFrame,
    vocab_df: DataFrame,
    key: str,
    broadcast: bool,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Left join ``df`` to a vocabulary table. Without a broadcast, the most frequent words are salted to reduce skew."""
    if broadcast:
        return df.join(F.broadcast(vocab_df), key, "left")
    return salted_join(df, vocab_df, [key], salt_cols, "left")


def sum_token_weights(
    df: DataFrame, weights_df: DataFrame, default_weight: float = 0.0
) -> DataFrame:
    """Replace each row's ``tokens`` with their count (``words_used``) and the sum of their weights (``total``)."""
    keys = [name for name in df.columns if name != "tokens"]
    exploded_df = df.select(*keys, explode_outer("tokens").alias("word"))
    total = (
        or_zero(F.sum("weight")) + (count("word") - count("weight")) * default_weight
    )
    return (
        join_vocabulary(
            exploded_df, weights_df, "word", is_small_vocabulary(weights_df), keys
        )
        .groupBy(*keys)
        .agg(count("word").cast("int").alias("words_used"), total.alias("total"))
    )


@dataclass(frozen=True)
class WordScorer:
    """Score a text by its mean word weight, using a table of ``word`` and ``weight``. Texts without words score 0.

    Like the neural models it substitutes for, it truncates texts to the first ``context`` words (no limit if None).
    It also reports ``words_used``.
    """

    weights: DataFrame
    unlisted: float = 0.0
    context: int | None = SCORING_CONTEXT

    def score(self, texts_df: DataFrame) -> DataFrame:
        tokens = (
            words("text")
            if self.context is None
            else F.slice(words("text"), 1, self.context)
        )
        totals_df = sum_token_weights(
            texts_df.withColumn("tokens", tokens).drop("text"),
            self.weights,
            self.unlisted,
        )
        return totals_df.withColumn("score", ratio("total", "words_used")).drop("total")
