"""Detect train/test leakage and build a leakage-free split.

A crawler extracts several pairs from one comment thread, and may recrawl a pair under a new ID. Splitting by ID puts
these related pairs in both splits, which inflates held-out metrics. Pairs are compared by 128-bit hashes, so no text
is shuffled. Threads are reduced to one row before sorting or matching, even if one holds a third of the pairs.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    lit,
    md5,
    posexplode,
    size,
    to_json,
    unhex,
    when,
)

from trajkit.functions.keys import shuffle_key
from trajkit.functions.numeric import ratio
from trajkit.operators.accuracy import delta_metrics, full_delta
from trajkit.operators.ranking import with_running_total
from trajkit.operators.skew import salted_join, broadcast_or_salted_join
from trajkit.operators.split import DEFAULT_SPLIT, TEST, TRAIN, SplitRule, filter_split
from trajkit.sources.schemas import TURN_LIST_COLUMNS
from trajkit.sources.scratch import materialize

# Ordered from most to least specific. Each type implies the ones after it.
LEAKAGE_TYPES = ("same_pair", "same_prompt", "same_thread")
UNRELATED = "unrelated"
MAX_THREAD_SHARE = 0.1


def _hash_turns(*turn_lists: Column | str) -> Column:
    return unhex(md5(to_json(array(*turn_lists))))


def build_leakage_keys(pairs: DataFrame, *keep_cols: str) -> DataFrame:
    """Materialize ``pair_id``, ``keep_cols`` and one hash key for each of the ``LEAKAGE_TYPES``.

    A thread is identified by the first non-system turn of the prompt. A pair without such a turn matches only its
    exact duplicates.
    """
    first_turn = F.slice(
        F.filter("prompt", lambda turn: ~turn.role.eqNullSafe("system")), 1, 1
    )
    pair_hash = _hash_turns(*TURN_LIST_COLUMNS)
    group_hashes = (
        when(size(first_turn) > 0, _hash_turns(turns)).otherwise(pair_hash)
        for turns in ("prompt", first_turn)
    )
    hash_cols = (
        digest.alias(name)
        for name, digest in zip(LEAKAGE_TYPES, (pair_hash, *group_hashes))
    )
    return materialize(pairs.select("pair_id", *keep_cols, *hash_cols))


def classify_leakage(keys: DataFrame) -> DataFrame:
    """Return the test rows with ``kinship``, the most specific leakage type they share with a train pair.

    ``keys`` is the output of ``build_leakage_keys`` and must include a ``split`` column.
    """
    hashes = keys.select(
        "pair_id",
        "split",
        posexplode(array(*LEAKAGE_TYPES)).alias("distance", "digest"),
    )
    train_hashes = filter_split(hashes, TRAIN).select("distance", "digest").distinct()
    matches = salted_join(
        filter_split(hashes, TEST),
        train_hashes,
        ["distance", "digest"],
        ["pair_id"],
        "semi",
    )
    closest_matches = matches.groupBy("pair_id").agg(
        get(lit(list(LEAKAGE_TYPES)), F.min("distance")).alias("kinship")
    )
    return (
        filter_split(keys, TEST)
        .drop(*LEAKAGE_TYPES)
        .join(closest_matches, "pair_id", "left")
        .fillna(UNRELATED, ["kinship"])
    )


def count_leakage(leakage: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate ``classify_leakage`` output per group into ``test_pairs``, counts by type and ``leaked_share``."""
    leakage_type = col("kinship")
    return leakage.groupBy(*group_cols).agg(
        count("*").alias("test_pairs"),
        *(count_if(leakage_type == name).alias(name) for name in LEAKAGE_TYPES),
        ratio(count_if(leakage_type != UNRELATED), count("*")).alias("leaked_share"),
    )


def accuracy_by_leakage_type(scores: DataFrame, leakage: DataFrame) -> DataFrame:
    """Compute test reward accuracy per run and leakage type (``kinship``). Only 'unrelated' pairs are truly unseen."""
    labelled_scores = scores.join(leakage.select("pair_id", "kinship"), "pair_id")
    return labelled_scores.groupBy("run_id", "kinship").agg(
        *delta_metrics(full_delta())
    )


def select_holdout_by_thread(
    keys: DataFrame,
    rule: SplitRule = DEFAULT_SPLIT,
    max_thread_share: float = MAX_THREAD_SHARE,
) -> DataFrame:
    """Return the ``pair_id`` values of a test split made of whole threads, given ``build_leakage_keys`` output.

    Threads are selected in the shuffled order of their minimum IDs, which avoids size bias, until the rule's test size
    is reached. A multi-pair thread larger than ``max_thread_share`` of that size stays in the train split. The result
    therefore exceeds the target by less than that share, and falls short only if there are too few eligible threads.
    """
    target_size = rule.test_size(keys.count())
    threads = keys.groupBy("same_thread").agg(
        count("*").alias("pairs"), F.min("pair_id").alias("least")
    )
    eligible = threads.filter(
        col("pairs") <= max(1, math.floor(target_size * max_thread_share))
    )
    cumulative = with_running_total(
        eligible, [], [shuffle_key("least", rule.seed), "same_thread"], col("pairs")
    )
    test_threads = cumulative.filter(
        col("through") - col("pairs") < target_size
    ).select("same_thread")
    return materialize(
        salted_join(keys, test_threads, ["same_thread"], ["pair_id"], "semi")
        .select("pair_id")
        .distinct()
    )


def with_holdout_split(pairs: DataFrame, holdout_ids: DataFrame) -> DataFrame:
    """Add ``split``: 'test' for pairs in ``holdout_ids``, a materialized table of unique IDs, and 'train' otherwise."""
    test_labels = holdout_ids.select("pair_id", lit(TEST).alias("split"))
    return broadcast_or_salted_join(
        pairs.drop("split"), test_labels, ["pair_id"], ["pair_id"], "left", lit(48)
    ).fillna(TRAIN, "split")


def with_thread_split(
    pairs: DataFrame,
    rule: SplitRule = DEFAULT_SPLIT,
    max_thread_share: float = MAX_THREAD_SHARE,
) -> DataFrame:
    """Add a ``split`` in which no test pair shares a thread with a train pair. Reads ``pairs`` twice."""
    return with_holdout_split(
        pairs,
        select_holdout_by_thread(build_leakage_keys(pairs), rule, max_thread_share),
    )
