"""Self-BLEU: the BLEU score of each generation, using the other samples for its prompt as references.

Sentence BLEU follows Papineni et al. (2002) with the exponential smoothing and effective order of Chen and
Cherry (2014). Texts are never compared pairwise. The k-th occurrence of an n-gram in a text is matched after
clipping if and only if another text in the group also has a k-th occurrence, so counting texts per ``(n-gram, k)``
finds all unmatched n-grams in time linear in the token count. Regular groups are aggregated within a single task;
only the n-grams of skewed groups are shuffled across all tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    explode,
    lag,
    lead,
    least,
    lit,
    log,
    sequence,
    size,
    when,
)

from trajkit.functions.numeric import or_zero
from trajkit.functions.text import bleu_tokens
from trajkit.operators.logs import RUN_PAIR_KEY
from trajkit.operators.ngrams import explode_ngram_orders
from trajkit.operators.prompt_groups import split_skewed_prompts
from trajkit.operators.relational import repartition_by_keys
from trajkit.operators.skew import salted_join
from trajkit.sources.scratch import materialize

NGRAM_ORDERS = (1, 2, 3, 4)


def _find_unshared_ngrams(texts: DataFrame) -> DataFrame:
    """Return the n-gram occurrences that appear in only one text of their group."""
    return (
        explode_ngram_orders(texts, NGRAM_ORDERS)
        .filter(col("start") + col("n") <= col("token_count"))
        .groupBy("gen_id", *RUN_PAIR_KEY, "n", "ngram")
        .count()
        .withColumn("occurrence", explode(sequence(lit(1), "count")))
        .groupBy(*RUN_PAIR_KEY, "n", "ngram", "occurrence")
        .agg(count("*").alias("texts"), F.min("gen_id").alias("gen_id"))
        .filter(col("texts") == 1)
    )


def _count_unmatched_ngrams(texts: DataFrame) -> DataFrame:
    """Count each generation's unmatched n-grams after clipping, as ``missed_<n>`` columns."""
    regular, skewed = split_skewed_prompts(texts, col("token_count"))
    # Partitioning by gen_id lets the per-text counts run without shuffling n-grams.
    unshared = _find_unshared_ngrams(regular).unionByName(
        _find_unshared_ngrams(repartition_by_keys(skewed, "gen_id"))
    )
    return unshared.groupBy("gen_id").agg(
        *(count_if(col("n") == n).alias(f"missed_{n}") for n in NGRAM_ORDERS)
    )


def _closest_reference_lengths(texts: DataFrame) -> DataFrame:
    """Return the closest length of another text per group and ``token_count``, preferring the shorter on ties."""
    length = col("token_count")
    length_window = Window.partitionBy(*RUN_PAIR_KEY).orderBy(length)
    shorter = lag(length).over(length_window)
    longer = lead(length).over(length_window)
    closest = (
        when(col("count") > 1, length)
        .when(longer.isNull() | (length - shorter <= longer - length), shorter)
        .otherwise(longer)
    )
    ref_lengths = (
        texts.groupBy(*RUN_PAIR_KEY, length)
        .count()
        .select(*RUN_PAIR_KEY, length, closest.alias("ref_length"))
    )
    return ref_lengths.filter(col("ref_length").isNotNull())


def _sentence_bleu(
    length: Column, ref_length: Column, unmatched: dict[int, Column]
) -> Column:
    log_precisions = lit(0.0)
    zero_match_orders = lit(0)
    for n in NGRAM_ORDERS:
        total = length - (n - 1)
        matches = total - unmatched[n]
        zero_match_orders = zero_match_orders + (matches == 0).cast("int")
        smoothed = when(matches > 0, matches).otherwise(F.pow(0.5, zero_match_orders))
        log_precisions = log_precisions + when(
            total > 0, log(smoothed / total)
        ).otherwise(0.0)
    log_brevity_penalty = least(1 - ref_length / length, lit(0.0))
    score = 100 * exp(
        log_brevity_penalty + log_precisions / least(length, lit(len(NGRAM_ORDERS)))
    )
    return when(length > unmatched[1], score).otherwise(0.0)


def self_bleu(texts: DataFrame) -> DataFrame:
    """Compute ``bleu`` (0 to 100) for every generation that shares its run and prompt with at least one other."""
    tokenized = texts.select(
        "gen_id", *RUN_PAIR_KEY, bleu_tokens("reply").alias("tokens")
    )
    tokenized = materialize(tokenized.withColumn("token_count", size("tokens")))
    lengths = salted_join(
        tokenized.drop("tokens"),
        _closest_reference_lengths(tokenized),
        [*RUN_PAIR_KEY, "token_count"],
        ["gen_id"],
    )
    unmatched = {n: or_zero(f"missed_{n}") for n in NGRAM_ORDERS}
    bleu = _sentence_bleu(col("token_count"), col("ref_length"), unmatched)
    return lengths.join(_count_unmatched_ngrams(tokenized), "gen_id", "left").select(
        "gen_id", *RUN_PAIR_KEY, "token_count", "ref_length", bleu.alias("bleu")
    )
