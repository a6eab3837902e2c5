"""Derive the current state from append-only logs with late-arriving, duplicate and corrected rows."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    monotonically_increasing_id,
    posexplode_outer,
    struct,
    when,
)

from trajkit.functions.logprobs import SCORING_CONTEXT, scored_logprob
from trajkit.functions.text import null_to_empty
from trajkit.operators.relational import latest, explode_columns
from trajkit.sources.schemas import SIDES

RUN_PAIR_KEY = ("run_id", "pair_id")
SCORE_SUBJECTS = (
    "chosen",
    "rejected",
    "chosen_first",
    "rejected_first",
    "chosen_start",
)


def deduplicate_log(log: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch or streaming log by ``key``, with map-side deduplication before the shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    # Spark deduplicates map-side in batch queries, but a stream would send every duplicate to the key's stateful task.
    return (
        log.mapInArrow(deduplicate_batches, log.schema) if log.isStreaming else log
    ).dropDuplicates([key])


def get_generations(generations: DataFrame, kind: str) -> DataFrame:
    """Return the deduplicated generations of one kind ('sample', 'best_of_n' or 'diversity')."""
    return deduplicate_log(generations.filter(col("kind") == kind), "gen_id")


def get_diversity_texts(generations: DataFrame) -> DataFrame:
    """Return the generations used to measure diversity, memorisation and tone, with null replies as empty strings."""
    return get_generations(generations, "diversity").withColumn(
        "reply", null_to_empty("reply")
    )


def pivot_score_entries(
    pair_scores: DataFrame, subjects: Sequence[str] = SCORE_SUBJECTS
) -> DataFrame:
    """Reshape the score log to one column per subject, holding ``(scored_at, score_id, score)`` or null."""
    entry = struct("scored_at", "score_id", "score")
    return pair_scores.select(
        *RUN_PAIR_KEY,
        *(when(col("subject") == name, entry).alias(name) for name in subjects),
    )


def newest_entries(entries: DataFrame) -> DataFrame:
    """Reduce ``pivot_score_entries`` output to each subject's latest entry per run and pair.

    Row order and duplicates do not affect the result.
    """
    return entries.groupBy(*RUN_PAIR_KEY).agg(
        *(F.max(name).alias(name) for name in entries.columns if name in SCORE_SUBJECTS)
    )


def extract_entry_scores(entries: DataFrame) -> DataFrame:
    """Extract the score from each entry struct as ``<subject>_score``."""
    scores = (
        col(name).score.alias(f"{name}_score")
        for name in entries.columns
        if name in SCORE_SUBJECTS
    )
    return entries.select(*RUN_PAIR_KEY, *scores)


def get_latest_scores(pair_scores: DataFrame) -> DataFrame:
    """Return one row per logged run and pair with the latest value of each ``<subject>_score``, even if it is null."""
    return extract_entry_scores(newest_entries(pivot_score_entries(pair_scores)))


def explode_tokens(log: DataFrame) -> DataFrame:
    """Explode both sides to one row per token with ``is_chosen``, 0-based ``place`` and ``token``.

    A side with no tokens yields one row with null ``place`` and ``token``. Group the result by ``row``, which keeps
    duplicate log rows separate. Tokens are then aggregated in the task that read them, using whole-stage codegen,
    which is several times faster than a higher-order function over the array.
    """
    sides = explode_columns(
        is_chosen=[True, False], tokens=[col(f"{side}_tokens") for side in SIDES]
    )
    indexed = log.withColumn("row", monotonically_increasing_id())
    return indexed.select("*", sides).select(
        "*", posexplode_outer("tokens").alias("place", "token")
    )


def when_side(side: str, value: Column) -> Column:
    """Return ``value`` for the ``explode_tokens`` rows of the given side, and null for the other side."""
    return when(col("is_chosen") == (side == "chosen"), value)


def get_latest_likelihoods(
    eval_logprobs: DataFrame, context_length: int = SCORING_CONTEXT
) -> DataFrame:
    """Return the latest ``chosen`` and ``rejected`` per run and pair as ``(tokens_used, mean_logprob, truncated)``."""
    logprob = scored_logprob(
        col("token"), col("place"), col("pad_token_id"), context_length
    )

    def summarise_side(side: str) -> Column:
        side_logprob = when_side(side, logprob)
        is_truncated = count_if(when_side(side, col("place") >= context_length)) > 0
        return struct(
            count(side_logprob).cast("int").alias("tokens_used"),
            avg(side_logprob).alias("mean_logprob"),
            is_truncated.alias("truncated"),
        ).alias(side)

    order_cols = ("scored_at", "log_id")
    summaries = (
        explode_tokens(eval_logprobs)
        .groupBy("row", *RUN_PAIR_KEY, *order_cols)
        .agg(*map(summarise_side, SIDES))
    )
    return latest(summaries.drop("row"), RUN_PAIR_KEY, order_cols).drop(*order_cols)


def get_likelihood_scores(eval_logprobs: DataFrame) -> DataFrame:
    """Return the latest per-token mean ``chosen_logprob`` and ``rejected_logprob`` for each run and pair."""
    means = (col(side).mean_logprob.alias(f"{side}_logprob") for side in SIDES)
    return get_latest_likelihoods(eval_logprobs).select(*RUN_PAIR_KEY, *means)
