"""Seeded, exact-size train/test split of pairs.

Pairs are ordered by their shuffle key and the first ``ceil(n * test_share)`` are held out. This needs no global
sort: counting keys by prefix locates the boundary key of the test split, and each pair is then assigned by
comparing its key with that boundary. The conversations are not shuffled, and a filter on the split is applied
before their JSON is parsed.
"""

import functools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, length, row_number, substring, when

from trajkit.functions.keys import DEFAULT_SEED, is_sampled, shuffle_key
from trajkit.operators.ranking import (
    count_shuffle_buckets,
    with_shuffle_bucket,
    with_shuffle_rank,
)
from trajkit.operators.skew import broadcast_or_salted_join
from trajkit.sources.scratch import cached, materialize

TRAIN = "train"
TEST = "test"

_KEY_DIGITS = 32
_DIGITS_PER_PASS = 2
_MAX_FETCHED_KEYS = 4096
_MAX_RANKED_IN_ONE_TASK = 4096
_ABOVE_ALL_KEYS = "g"


@dataclass(frozen=True)
class SplitRule:
    """Split configuration: the fraction of pairs to hold out and the shuffle seed."""

    test_share: float = 0.05
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if not 0 <= self.test_share <= 1:
            raise ValueError(
                f"test_share must lie between 0 and 1, not {self.test_share}."
            )

    def test_size(self, pairs: int) -> int:
        return math.ceil(pairs * self.test_share)


DEFAULT_SPLIT = SplitRule()


def _find_key_bounds(
    pairs: DataFrame, seed: int, get_offsets: Callable[[int], Sequence[int]]
) -> list[str]:
    """For each offset in ``get_offsets(total_pairs)``, return a bound with exactly that many keys below it."""
    with cached(pairs.select("pair_id")) as ids:
        key = shuffle_key("pair_id", seed)

        @functools.cache
        def count_by_prefix(prefix: str, digits: int) -> list:
            return sorted(
                ids.filter(key.startswith(prefix))
                .groupBy(substring(key, 1, digits))
                .count()
                .collect()
            )

        def find_bound(buckets: list, offset: int) -> str:
            for prefix, size in buckets:
                if offset >= size:
                    offset -= size
                elif offset == 0 or len(prefix) == _KEY_DIGITS:
                    return prefix
                else:
                    digits = (
                        _KEY_DIGITS
                        if size <= _MAX_FETCHED_KEYS
                        else len(prefix) + _DIGITS_PER_PASS
                    )
                    return find_bound(count_by_prefix(prefix, digits), offset)
            return _ABOVE_ALL_KEYS

        root_buckets = count_by_prefix("", _DIGITS_PER_PASS)
        return [
            find_bound(root_buckets, offset)
            for offset in get_offsets(sum(size for _, size in root_buckets))
        ]


def _label(is_test: Column) -> Column:
    return when(is_test, TEST).otherwise(TRAIN)


def build_split_label(pairs: DataFrame, rule: SplitRule = DEFAULT_SPLIT) -> Column:
    """Count the pairs and return an expression that maps each ``pair_id`` to its split."""
    return build_incremental_split_label(pairs, rule, earlier=0, held_out=0)


def build_incremental_split_label(
    pairs: DataFrame, rule: SplitRule, earlier: int, held_out: int
) -> Column:
    """Return the split expression for new pairs, given ``earlier`` existing pairs of which ``held_out`` stay in test."""
    (test_end,) = _find_key_bounds(
        pairs, rule.seed, lambda num_new: [rule.test_size(earlier + num_new) - held_out]
    )
    return _label(shuffle_key("pair_id", rule.seed) < test_end)


def stable_split_label(rule: SplitRule = DEFAULT_SPLIT) -> Column:
    """Return a split expression that is stable as pairs are added. The test fraction is only approximate."""
    return _label(is_sampled("pair_id", rule.test_share, rule.seed))


def split_by_rank(rank: Column, test_size: Column | int) -> dict[str, Column]:
    """Derive ``split`` and ``split_rank`` from a precomputed global ``rank`` in shuffle order."""
    is_test = rank <= test_size
    return {
        "split": _label(is_test),
        "split_rank": when(is_test, rank).otherwise(rank - test_size),
    }


def with_split(pairs: DataFrame, rule: SplitRule = DEFAULT_SPLIT) -> DataFrame:
    """Add a ``split`` column with the value 'train' or 'test'."""
    return pairs.withColumn("split", build_split_label(pairs, rule))


def with_split_per_group(
    pairs: DataFrame, group_col: str, rule: SplitRule = DEFAULT_SPLIT
) -> DataFrame:
    """Add ``split``, computed independently per group. Only the ids in each group's boundary bucket are sorted."""
    key = shuffle_key("pair_id", rule.seed)
    test_size = ceil(
        F.sum("_inside").over(Window.partitionBy(group_col)) * float(rule.test_share)
    )
    with cached(pairs.select(group_col, "pair_id")) as ids:
        buckets = count_shuffle_buckets(ids, group_col, rule.seed).withColumn(
            "_wanted", test_size - col("_before")
        )
        boundaries = materialize(
            with_shuffle_bucket(ids, rule.seed)
            .join(
                buckets.filter(col("_wanted").between(1, col("_inside"))),
                [group_col, "_bucket"],
            )
            .withColumn(
                "_place",
                row_number().over(
                    Window.partitionBy(group_col, "_bucket").orderBy(key)
                ),
            )
            .filter(col("_place") == col("_wanted"))
            .select(group_col, key.alias("_last_test_key"))
        )
    joined = broadcast_or_salted_join(
        pairs, boundaries, [group_col], ["pair_id"], "left", length(group_col) + 80
    )
    return joined.select(
        *pairs.columns, _label(key <= col("_last_test_key")).alias("split")
    )


def filter_split(pairs: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return pairs.filter(col("split") == split)


def with_split_rank(
    pairs: DataFrame, seed: int = DEFAULT_SEED, name: str = "split_rank"
) -> DataFrame:
    """Add each row's 1-based rank within its split, in shuffle order. Scans ``pairs`` twice."""
    return with_shuffle_rank(
        pairs, count_shuffle_buckets(pairs, "split", seed), "split", seed, name
    )


def take_pairs_per_split(
    pairs: DataFrame,
    limit: int,
    rule: SplitRule = DEFAULT_SPLIT,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Return the first ``limit`` pairs of each split, with ``split`` and ``split_rank``.

    The result for a smaller limit is always a prefix of that for a larger one, and only the selected pairs are
    shuffled. Pass ``ids`` to count on a cheaper table with the same ``pair_id`` values. Large limits use bucketed ranking.
    """

    def get_offsets(total: int) -> list[int]:
        test_size = rule.test_size(total)
        return [min(limit, test_size), test_size, test_size + limit]

    ids = pairs if ids is None else ids
    test_head_end, test_end, train_head_end = _find_key_bounds(
        ids, rule.seed, get_offsets
    )
    key = shuffle_key("pair_id", rule.seed)
    in_head = (key < test_head_end) | ((key >= test_end) & (key < train_head_end))
    head, head_ids = (
        df.filter(in_head).withColumn("split", _label(key < test_end))
        for df in (pairs, ids)
    )
    if limit <= _MAX_RANKED_IN_ONE_TASK:
        return head.withColumn(
            "split_rank", row_number().over(Window.partitionBy("split").orderBy(key))
        )
    ranked = with_shuffle_rank(
        head,
        count_shuffle_buckets(head_ids, "split", rule.seed),
        "split",
        rule.seed,
        "split_rank",
    )
    return ranked.withColumn("split_rank", col("split_rank").cast("int"))
