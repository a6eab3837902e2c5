"""Analyse reward-scored generations: compare samples with the human reply and select the best of N candidates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    flatten,
    length,
    row_number,
    sort_array,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
)

from trajkit.functions.numeric import is_finite, or_zero
from trajkit.functions.text import null_to_empty
from trajkit.functions.turns import continuation_prefix
from trajkit.operators.logs import RUN_PAIR_KEY, get_generations, deduplicate_log
from trajkit.operators.skew import salted_join

CANDIDATE_COUNTS = (1, 2, 4, 8, 16)


def _deduplicate_scores(generation_scores_df: DataFrame) -> DataFrame:
    return deduplicate_log(generation_scores_df.select("gen_id", "score"), "gen_id")


def join_candidate_scores(
    generations_df: DataFrame, generation_scores_df: DataFrame
) -> DataFrame:
    """Return the deduplicated best-of-N generations that have a finite ``score``. Supports batch and streaming input."""
    finite_scores_df = _deduplicate_scores(
        generation_scores_df.filter(is_finite(col("score")))
    )
    return get_generations(generations_df, "best_of_n").join(finite_scores_df, "gen_id")


def candidate_sort_key(*payload: Column | str) -> Column:
    """Build a struct that sorts the best candidate first: by descending score, then by generation order."""
    return struct(
        (-col("score")).alias("behind"), "sample_no", "gen_id", "score", *payload
    )


def count_scores(candidates_df: DataFrame) -> DataFrame:
    """Count candidates per prompt and ``score``. Only distinct scores are shuffled, however large the group is."""
    return candidates_df.groupBy(*RUN_PAIR_KEY, "score").count()


def collect_score_lists(counts_df: DataFrame) -> DataFrame:
    """Collect each prompt's ``all_scores`` in descending order, expanding the counts only after the last shuffle.

    ``counts_df`` may be a union of ``count_scores`` results for separate batches of candidates.
    """
    sorted_counts = sort_array(
        collect_list(struct("score", col("count").cast("int").alias("times"))),
        asc=False,
    )
    expanded_scores = flatten(
        transform(sorted_counts, lambda entry: array_repeat(entry.score, entry.times))
    )
    return counts_df.groupBy(*RUN_PAIR_KEY).agg(expanded_scores.alias("all_scores"))


def picks(candidates_df: DataFrame, list_scores: bool = False) -> DataFrame:
    """Return each prompt's best and worst candidates with their scores.

    ``list_scores`` adds ``all_scores`` in descending order, the only column that grows with group size.
    """
    extremes_df = candidates_df.groupBy(*RUN_PAIR_KEY).agg(
        count("*").alias("candidates"),
        F.min(candidate_sort_key("reply")).alias("best"),
        F.max(candidate_sort_key("reply")).alias("worst"),
    )
    if list_scores:
        # Force a sort-merge join: the planner estimates an array's size as one element and would broadcast the lists.
        extremes_df = extremes_df.join(
            collect_score_lists(count_scores(candidates_df)).hint("merge"),
            list(RUN_PAIR_KEY),
        )
    field_names = ("gen_id", "reply", "score")
    optional_cols = ["all_scores"] if list_scores else []
    fields = (
        col(extreme)[name].alias(f"{extreme}_{name}")
        for extreme in ("best", "worst")
        for name in field_names
    )
    spread = col("best.score") - col("worst.score")
    return extremes_df.select(
        *RUN_PAIR_KEY,
        "candidates",
        *fields,
        *optional_cols,
        spread.alias("score_spread"),
    )


def summarise_score_spread(candidates_df: DataFrame) -> DataFrame:
    """Summarise, per run, the spread between each prompt's best and worst scores. Prompts are weighted equally."""
    prompt_stats_df = candidates_df.groupBy(*RUN_PAIR_KEY).agg(
        count("*").alias("size"),
        F.max("score").alias("best"),
        F.min("score").alias("worst"),
    )
    return prompt_stats_df.groupBy("run_id").agg(
        count("*").alias("prompts"),
        F.min("size").alias("min_candidates"),
        F.max("size").alias("max_candidates"),
        avg(col("best") - col("worst")).alias("mean_spread"),
        avg("best").alias("mean_best"),
    )


def reward_curve(
    candidates_df: DataFrame, candidate_counts: Sequence[int] = CANDIDATE_COUNTS
) -> DataFrame:
    """Compute the mean best score and mean spread per run and n, using only each prompt's first n candidates."""
    sample_window = Window.partitionBy(*RUN_PAIR_KEY).orderBy("sample_no", "gen_id")
    # Filter directly on the row number so each task can apply the group limit before the shuffle.
    first_n_df = candidates_df.withColumn("n", row_number().over(sample_window)).filter(
        col("n") <= max(candidate_counts)
    )
    return (
        first_n_df.withColumns(
            {
                "best": F.max("score").over(sample_window),
                "worst": F.min("score").over(sample_window),
            }
        )
        .filter(col("n").isin(*candidate_counts))
        .groupBy("run_id", "n")
        .agg(
            count("*").alias("prompts"),
            avg("best").alias("mean_best"),
            avg(col("best") - col("worst")).alias("mean_spread"),
        )
    )


def length_preference(candidates_df: DataFrame) -> DataFrame:
    """Measure length bias per run: the mean length of all and of best candidates, and the length-score correlation."""
    lengths_df = candidates_df.withColumn("length", or_zero(length("reply")))
    both_vary = (F.min("length") < F.max("length")) & (F.min("score") < F.max("score"))
    pearson = try_divide(
        covar_pop("length", "score"), stddev_pop("length") * stddev_pop("score")
    )
    overall_df = lengths_df.groupBy("run_id").agg(
        count("*").alias("candidates"),
        avg("length").alias("mean_length"),
        when(both_vary, pearson).alias("correlation"),
    )
    best_lengths_df = (
        lengths_df.groupBy(*RUN_PAIR_KEY)
        .agg(F.min(candidate_sort_key("length")).alias("best"))
        .groupBy("run_id")
        .agg(avg("best.length").alias("mean_best_length"))
    )
    joined_df = overall_df.join(best_lengths_df, "run_id")
    return joined_df.select(
        "run_id", "candidates", "mean_length", "mean_best_length", "correlation"
    )


def extract_human_openings(pairs_df: DataFrame) -> DataFrame:
    """Return each pair's ``prompt`` and ``chosen_start``, the prefix of the human-written continuation."""
    return pairs_df.select(
        "pair_id",
        "prompt",
        continuation_prefix(col("chosen"), col("prompt")).alias("chosen_start"),
    )


def join_sample_scores(
    generations_df: DataFrame,
    generation_scores_df: DataFrame,
    scores_df: DataFrame,
    openings_df: DataFrame,
) -> DataFrame:
    """Return each sampled reply with its reward, the human reply's reward and their difference.

    Only pairs in ``openings_df``, the output of ``extract_human_openings``, are included.
    """
    samples_df = get_generations(generations_df, "sample").join(
        _deduplicate_scores(generation_scores_df), "gen_id", "left"
    )
    sampled_keys_df = (
        generations_df.filter(col("kind") == "sample").select(*RUN_PAIR_KEY).distinct()
    )
    human_df = sampled_keys_df.join(openings_df, "pair_id").join(
        scores_df, list(RUN_PAIR_KEY), "left"
    )
    return salted_join(samples_df, human_df, RUN_PAIR_KEY, ["gen_id"]).select(
        "gen_id",
        *RUN_PAIR_KEY,
        "prompt",
        null_to_empty("reply").alias("generated"),
        "chosen_start",
        col("score").alias("rm_score_generated"),
        col("chosen_start_score").alias("rm_score_chosen"),
        (col("score") - col("chosen_start_score")).alias("rm_score_delta"),
    )
