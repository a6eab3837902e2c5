"""Naive Bayes models over word presence: a lightweight reward model and a tone classifier.

Both are fitted in a single counting pass and stored as a table of ``word`` and ``weight``, so neither the data nor
the vocabulary has to fit in memory, and the fit is deterministic regardless of partitioning.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_except,
    col,
    count_if,
    explode,
    log,
    rint,
    when,
)

from trajkit.functions.numeric import sigmoid
from trajkit.functions.text import words
from trajkit.functions.turns import as_text
from trajkit.models.scorers import sum_token_weights
from trajkit.operators.relational import with_columns_evaluated_once, explode_columns
from trajkit.sources.schemas import SIDES

# Weights are quantised to this step so that sums are exact in any order and identical texts get identical scores.
_WEIGHT_STEP = 2.0**-20
# Sentinel token that the tone classifier appends to every text to encode the class prior. Real words are never empty.
_PRIOR_TOKEN = ""


def _vocabulary(text: Column | str) -> Column:
    return array_distinct(words(text))


def _compute_word_log_odds(labelled_tokens: DataFrame, smoothing: float) -> DataFrame:
    """Compute smoothed log-odds per word from rows of ``tokens`` labelled positive (``favours``) or negative.

    Counts are first scaled to equal class totals, so that a text does not score higher just for having more words.
    """
    pos_count = col("pro")
    neg_count = col("contra")
    counts = (
        labelled_tokens.select("favours", explode("tokens").alias("word"))
        .groupBy("word")
        .agg(
            count_if("favours").alias("pro"), count_if(~col("favours")).alias("contra")
        )
    )
    imbalance_ratio = counts.select(
        (F.sum(pos_count) + 1) / (F.sum(neg_count) + 1)
    ).scalar()
    scaled_pos_count = when(col("word") == _PRIOR_TOKEN, pos_count).otherwise(
        pos_count / imbalance_ratio
    )
    weight = log((scaled_pos_count + smoothing) / (neg_count + smoothing))
    return counts.select(
        "word", (rint(weight / _WEIGHT_STEP) * _WEIGHT_STEP).alias("weight")
    )


@dataclass(frozen=True)
class RewardModel:
    """Scores a conversation by the log-odds of its words appearing in the chosen rather than the rejected side."""

    weights: DataFrame

    @classmethod
    def fit(cls, train: DataFrame, smoothing: float = 50.0) -> "RewardModel":
        """Fit on the words unique to one side of each preference pair, so the shared prompt cancels out."""
        tokenised = with_columns_evaluated_once(
            train, **{f"{side}_words": words(as_text(col(side))) for side in SIDES}
        )
        exclusive_words = [
            array_except("chosen_words", "rejected_words"),
            array_except("rejected_words", "chosen_words"),
        ]
        return cls(
            _compute_word_log_odds(
                tokenised.select(
                    explode_columns(favours=[True, False], tokens=exclusive_words)
                ),
                smoothing,
            )
        )

    def score(self, texts: DataFrame) -> DataFrame:
        totals = sum_token_weights(
            texts.withColumn("tokens", _vocabulary("text")).drop("text"), self.weights
        )
        return totals.withColumnRenamed("total", "score")


@dataclass(frozen=True)
class ToneClassifier:
    """Classifies replies as informal or formal."""

    weights: DataFrame

    @staticmethod
    def _with_tokens(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "tokens", array_append(_vocabulary("reply"), _PRIOR_TOKEN)
        ).drop("reply")

    @classmethod
    def fit(cls, examples: DataFrame, smoothing: float = 1.0) -> "ToneClassifier":
        """Fit on rows of ``reply`` and ``is_informal``, dropping rows with a null label."""
        labelled = examples.select("reply", col("is_informal").alias("favours")).dropna(
            subset="favours"
        )
        return cls(_compute_word_log_odds(cls._with_tokens(labelled), smoothing))

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``reply`` with ``informal_prob``, which is 0.5 if the model has no learnt weights."""
        totals = sum_token_weights(self._with_tokens(df), self.weights)
        return totals.withColumn("informal_prob", sigmoid(col("total"))).drop(
            "total", "words_used"
        )

    def score(self, texts: DataFrame) -> DataFrame:
        """Adapt ``predict`` to the scorer interface, mapping ``text`` to ``score``."""
        return self.predict(texts.withColumnRenamed("text", "reply")).withColumnRenamed(
            "informal_prob", "score"
        )
