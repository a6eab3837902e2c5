"""Diversity metrics for sets of replies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    length,
    lit,
    min_by,
    row_number,
    when,
)

from trajkit.functions.keys import DEFAULT_SEED, shuffle_key
from trajkit.functions.numeric import or_zero, ratio
from trajkit.operators.bleu import self_bleu
from trajkit.operators.logs import RUN_PAIR_KEY
from trajkit.operators.ngrams import explode_ngrams, explode_ngram_orders, with_words
from trajkit.operators.prompt_groups import split_skewed_prompts
from trajkit.sources.scratch import materialize

DISTINCT_ORDERS = (1, 2)
ALL_RUNS = "all"


def compute_distinct_n(
    texts: DataFrame, group_cols: Sequence[str], orders: Sequence[int] = DISTINCT_ORDERS
) -> DataFrame:
    """Compute distinct-n (Li et al., 2016), the ratio of unique to total n-grams, per group and ``n``."""
    counts = (
        explode_ngram_orders(with_words(texts), orders)
        .groupBy(*group_cols, "n", "ngram")
        .count()
    )
    total = or_zero(F.sum(when(col("ngram").isNotNull(), col("count"))))
    unique = count("ngram")
    return counts.groupBy(*group_cols, "n").agg(
        total.alias("total_ngrams"),
        unique.alias("unique_ngrams"),
        ratio(unique, total).alias("ratio"),
    )


def distinct_ratios(texts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per group with ``distinct_1`` and ``distinct_2`` columns."""
    ratios = (
        F.max(when(col("n") == n, col("ratio"))).alias(f"distinct_{n}")
        for n in DISTINCT_ORDERS
    )
    return compute_distinct_n(texts, group_cols).groupBy(*group_cols).agg(*ratios)


def sketched_ngram_variety(
    texts: DataFrame, orders: Sequence[int] = DISTINCT_ORDERS, precision: int = 15
) -> DataFrame:
    """Estimate distinct-n per run and across all runs, without shuffling n-grams.

    Each task keeps one HyperLogLog sketch of ``2 ** precision`` registers per run and order; the default has a
    standard error of 0.6%. The per-run sketches are merged for the overall estimate.
    """
    per_run = (
        explode_ngram_orders(with_words(texts), orders)
        .groupBy("run_id", "n")
        .agg(
            count("ngram").alias("total"),
            hll_sketch_agg("ngram", precision).alias("sketch"),
        )
        .withColumn(
            "scope", explode(array(col("run_id").cast("string"), lit(ALL_RUNS)))
        )
    )
    placeholder_rows = texts.sparkSession.range(1, numPartitions=1).select(
        lit(ALL_RUNS).alias("scope"), explode(lit(list(orders))).alias("n")
    )
    total = or_zero(F.sum("total"))
    unique = least(
        hll_sketch_estimate(hll_union_agg("sketch", allowDifferentLgConfigK=True)),
        total,
    )
    return (
        per_run.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("scope", "n")
        .agg(
            total.alias("total_ngrams"),
            unique.alias("unique_estimate"),
            ratio(unique, total).alias("ratio_estimate"),
        )
    )


def _count_replies(texts: DataFrame) -> DataFrame:
    return texts.groupBy(*RUN_PAIR_KEY).agg(
        count("*").alias("samples"), count_distinct("reply").alias("unique_replies")
    )


def diversity_per_prompt(texts: DataFrame) -> DataFrame:
    """Compute diversity metrics over each prompt's samples, to identify prompts with mode collapse."""
    texts = materialize(texts.select("gen_id", *RUN_PAIR_KEY, "reply"))
    regular, skewed = split_skewed_prompts(texts, length("reply"))
    # Aggregate the two subsets separately so that reply and word counts for regular prompts reuse one shuffle.
    reply_counts = _count_replies(regular).unionByName(_count_replies(skewed))
    ratios = distinct_ratios(regular, RUN_PAIR_KEY).unionByName(
        distinct_ratios(skewed, RUN_PAIR_KEY)
    )
    bleu = self_bleu(texts).groupBy(*RUN_PAIR_KEY).agg(avg("bleu").alias("self_bleu"))
    return reply_counts.join(ratios, list(RUN_PAIR_KEY)).join(
        bleu, list(RUN_PAIR_KEY), "left"
    )


def sample_sizes(texts: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return each run's text and prompt counts, and its minimum and maximum samples per prompt.

    ``samples_per_prompt`` is the sample count of the run's first prompt in split order.
    """
    return (
        texts.groupBy(*RUN_PAIR_KEY)
        .count()
        .groupBy("run_id")
        .agg(
            F.sum("count").alias("num_texts"),
            count("*").alias("num_prompts"),
            F.min("count").alias("min_samples"),
            F.max("count").alias("max_samples"),
            min_by("count", shuffle_key("pair_id", seed)).alias("samples_per_prompt"),
        )
    )


def top_phrases(texts: DataFrame, n: int = 4, top_k: int = 20) -> DataFrame:
    """Return each run's ``top_k`` n-word phrases, ranked by the number of prompts whose replies contain them."""
    counts = (
        explode_ngrams(with_words(texts), n)
        .groupBy("run_id", col("ngram").alias("phrase"))
        .agg(
            count_distinct("pair_id").alias("prompts"), count("*").alias("occurrences")
        )
    )
    rank_window = Window.partitionBy("run_id").orderBy(
        desc("prompts"), desc("occurrences"), "phrase"
    )
    # Filter directly on the row number so that each task shuffles only its local top-k phrases.
    ranked = counts.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_k
    )
    return ranked.select("run_id", "place", "phrase", "prompts", "occurrences")
