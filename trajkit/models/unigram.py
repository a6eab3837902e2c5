"""A unigram language model, used as a supervised baseline that needs no accelerator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, log, when

from trajkit.functions.numeric import or_zero
from trajkit.functions.text import words
from trajkit.functions.turns import as_text
from trajkit.models.scorers import WordScorer
from trajkit.operators.losses import TIE_TOLERANCE
from trajkit.operators.scoring import score_pair_sides
from trajkit.sources.schemas import SIDES
from trajkit.sources.tables import create_small_dataframe

UNKNOWN_TOKEN = ""


def fit_unigram(train_df: DataFrame) -> DataFrame:
    """Compute the add-one smoothed ``logprob`` of each word in the chosen sides, with ``''`` for unseen words."""
    occurrences = col("occurrences")
    counts_df = (
        train_df.select(explode(words(as_text(col("chosen")))).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("occurrences"))
    )
    smoothed_total = counts_df.select(or_zero(F.sum(occurrences + 1)) + 1).scalar()
    unknown_df = create_small_dataframe(
        train_df.sparkSession,
        [{"word": UNKNOWN_TOKEN, "occurrences": 0}],
        "word string, occurrences bigint",
    )
    return counts_df.unionByName(unknown_df).withColumn(
        "logprob", log((occurrences + 1) / smoothed_total)
    )


def make_unigram_scorer(model_df: DataFrame) -> WordScorer:
    """Build a scorer that returns the mean log-probability per word under the unigram model."""
    unknown_logprob = (
        model_df.filter(col("word") == UNKNOWN_TOKEN)
        .select(F.max("logprob"))
        .first()[0]
    )
    return WordScorer(
        model_df.select("word", col("logprob").alias("weight")),
        unlisted=unknown_logprob,
    )


def compute_pair_likelihoods(pairs_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return each side's mean log-probability (null if it has no words) and a ``prefers_chosen`` flag per pair."""
    mean_logprob = when(col("words_used") > 0, col("score"))
    side_aggs = (
        F.max(when(col("side") == side, mean_logprob)).alias(f"{side}_logprob")
        for side in SIDES
    )
    prefers_chosen = (
        col("chosen_logprob") - col("rejected_logprob") > TIE_TOLERANCE
    ).eqNullSafe(True)
    scores_df = score_pair_sides(pairs_df, make_unigram_scorer(model_df))
    return (
        scores_df.groupBy("pair_id")
        .agg(*side_aggs)
        .withColumn("prefers_chosen", prefers_chosen)
    )
