"""Profiling statistics for a dataset, computed before training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    percentile_approx,
    size,
    when,
)

from trajkit.functions import turns
from trajkit.functions.numeric import exceeds, is_finite, or_zero
from trajkit.operators import quantiles
from trajkit.operators.relational import explode_columns
from trajkit.sources.schemas import SIDES, TURN_LIST_COLUMNS

CONTEXT_LENGTHS = (1024, 2048, 4096, 8192)
THRESHOLDS = (0, 1, 2, 5, 10, 25, 50, 100)

_VERSION_COLUMNS = ("folder", "source")
_ROLLUP_LABEL = "*"


def turn_counts() -> dict[str, Column]:
    """Return a ``<list>_turns`` expression for each of a pair's three turn lists."""
    return {f"{name}_turns": size(name) for name in TURN_LIST_COLUMNS}


def token_counts() -> dict[str, Column]:
    """Return a ``<list>_tokens`` expression for each of a pair's three turn lists, estimated from character counts."""
    return {
        f"{name}_tokens": turns.estimated_tokens(col(name))
        for name in TURN_LIST_COLUMNS
    }


def _unpivot_measures(
    pairs: DataFrame, group_cols: Sequence[str], measures: dict[str, Column]
) -> DataFrame:
    return pairs.select(
        *group_cols,
        explode_columns(measure=list(measures), value=list(measures.values())),
    )


def pair_lengths(pairs: DataFrame) -> DataFrame:
    """Return the turn counts and estimated token counts of each pair, dropping the text."""
    length_cols = turn_counts() | token_counts()
    return pairs.withColumns(length_cols).select("pair_id", *length_cols)


def length_profile(lengths: DataFrame, group_col: str = "split") -> DataFrame:
    """Compute exact summary statistics per group for each ``pair_lengths`` measure."""
    keys = [group_col, "measure"]
    values = _unpivot_measures(
        lengths,
        [group_col],
        {name: col(name) for name in turn_counts() | token_counts()},
    )
    return quantiles.summarise_histogram(quantiles.length_histogram(values, keys), keys)


def sketched_length_profile(pairs: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Summarise token lengths per source in one pass. Quartiles have a relative rank error of at most ``1 / accuracy``."""
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (
        _unpivot_measures(pairs, ["source"], token_counts())
        .groupBy("source", "measure")
        .agg(
            count("*").alias("pairs"),
            F.min("value").alias("min_value"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(("p25", "p50", "p75"))
            ),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
        )
    )


def version_profile(pairs: DataFrame) -> DataFrame:
    """Compute exact summary statistics of token lengths and score margin per source, per folder and overall."""
    measures = token_counts() | {"score_delta": col("score_delta")}
    values = _unpivot_measures(pairs, _VERSION_COLUMNS, measures).filter(
        is_finite(col("value"))
    )
    rollup_levels = explode_columns(
        grain=["source", "folder", "all"],
        folder=[col("folder"), col("folder"), _ROLLUP_LABEL],
        source=[col("source"), _ROLLUP_LABEL, _ROLLUP_LABEL],
    )
    keys = ["grain", *_VERSION_COLUMNS, "measure"]
    counts = (
        values.groupBy(*_VERSION_COLUMNS, "measure", "value")
        .count()
        .select(rollup_levels, "measure", "value", "count")
        .groupBy(*keys, "value")
        .agg(F.sum("count").alias("count"))
    )
    return quantiles.summarise_histogram(
        quantiles.continuous_histogram(counts, keys), keys
    )


def truncation_stats(
    lengths: DataFrame, max_lengths: Sequence[int] = CONTEXT_LENGTHS
) -> DataFrame:
    """Count the pairs that fit each context length and the tokens lost to truncation, per ``split`` and ``source``.

    ``lengths`` must contain those two columns and the ``token_counts`` columns of each pair.
    """
    max_length = col("max_length")
    excess_by_side = [
        greatest(col(f"{side}_tokens") - max_length, lit(0)) for side in SIDES
    ]
    truncated_tokens = excess_by_side[0] + excess_by_side[1]
    return (
        lengths.withColumn("max_length", explode(lit(list(max_lengths))))
        .groupBy("split", "source", "max_length")
        .agg(
            count("*").alias("pairs"),
            count_if(col("prompt_tokens") <= max_length).alias("prompts_fit"),
            count_if(truncated_tokens == 0).alias("pairs_fit"),
            (count_if(truncated_tokens == 0) / count("*")).alias("fit_share"),
            F.sum(truncated_tokens).alias("tokens_cut"),
        )
    )


def retention_by_threshold(
    pairs: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Count the valid pairs per source that each candidate ``score_delta`` threshold would retain."""
    retained_counts = array(
        *(count_if(exceeds(col("score_delta"), threshold)) for threshold in thresholds)
    )
    source_counts = pairs.groupBy("source").agg(
        count("*").alias("loaded"), retained_counts.alias("kept")
    )
    by_threshold = inline(arrays_zip(lit(list(thresholds)).alias("threshold"), "kept"))
    loaded, kept = col("loaded"), col("kept")
    return source_counts.select("source", "loaded", by_threshold).select(
        "source",
        "threshold",
        loaded,
        kept,
        (loaded - kept).alias("dropped"),
        (kept / loaded).alias("kept_share"),
    )


def count_prefix_relations(pairs: DataFrame) -> DataFrame:
    """Count how often each side extends the prompt, equals it, is a prefix of it, or is none of these."""
    relations = explode_columns(
        side=SIDES,
        form=[turns.prompt_relation(col(side), col("prompt")) for side in SIDES],
    )
    counts = (
        pairs.select(*_VERSION_COLUMNS, relations)
        .groupBy(*_VERSION_COLUMNS, "side", "form")
        .agg(count("*").alias("pairs"))
    )
    return counts.withColumn(
        "share",
        col("pairs")
        / F.sum("pairs").over(Window.partitionBy(*_VERSION_COLUMNS, "side")),
    )


def length_bias(pairs: DataFrame) -> DataFrame:
    """Summarise the branch length difference in characters (chosen minus rejected), per folder and source."""
    chosen_length, rejected_length = (
        turns.content_length(turns.branch_turns(col(side), col("prompt")))
        for side in SIDES
    )
    gap_histogram = quantiles.length_histogram(
        pairs.select(
            *_VERSION_COLUMNS, (chosen_length - rejected_length).alias("value")
        ),
        _VERSION_COLUMNS,
    )
    return gap_histogram.groupBy(*_VERSION_COLUMNS).agg(
        F.sum("count").alias("pairs"),
        or_zero(F.sum(when(col("value") > 0, col("count")))).alias("chosen_longer"),
        or_zero(F.sum(when(col("value") < 0, col("count")))).alias("rejected_longer"),
        quantiles.histogram_mean().alias("mean_gap"),
        quantiles.histogram_quartile(2).alias("median_gap"),
    )
