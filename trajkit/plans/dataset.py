"""Build train and test tables from a directory of crawler shards, or profile the data before building."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from trajkit.operators import validation
from trajkit.operators.conversations import previews
from trajkit.operators.profiles import length_profile, pair_lengths
from trajkit.operators.ranking import (
    count_shuffle_buckets,
    with_row_number,
    with_shuffle_rank,
)
from trajkit.operators.split import (
    DEFAULT_SPLIT,
    TEST,
    TRAIN,
    SplitRule,
    take_pairs_per_split,
    split_by_rank,
    build_split_label,
    with_split,
)
from trajkit.parallel import run_together
from trajkit.sources.files import HadoopFileSystem
from trajkit.sources.schemas import TURN_LIST_COLUMNS
from trajkit.sources.scratch import materialize
from trajkit.sources.shards import read_shards
from trajkit.sources.tables import save_table

log = logging.getLogger(__name__)


class EmptyDatasetError(ValueError):
    """Raised when the shards contain no usable pairs."""


@dataclass(frozen=True)
class LoadSettings:
    """Filter and split settings for loading pairs from a directory of shards.

    ``source`` is a file name prefix; an empty value matches all files. Pairs need a ``score_delta`` strictly above
    ``threshold``. A ``strict`` load fails on an invalid row instead of quarantining it.
    """

    source: str | None = None
    threshold: float = 0.0
    split: SplitRule = DEFAULT_SPLIT
    strict: bool = False

    def nothing_kept(self, location: str, any_loaded: bool) -> EmptyDatasetError:
        if any_loaded:
            return EmptyDatasetError(
                f"No pair in {location} has a score_delta above {self.threshold}."
            )
        return EmptyDatasetError(
            f"{location} has no readable row for the source {self.source or '(any)'!r}."
        )


DEFAULT_LOAD = LoadSettings()


@dataclass(frozen=True)
class BuiltDataset:
    pairs: DataFrame
    index: DataFrame
    quarantine: DataFrame
    counts: dict[str, int]


@dataclass(frozen=True)
class Inspection:
    profile: DataFrame
    previews: DataFrame


def load_filtered_pairs(
    spark: SparkSession, location: str, settings: LoadSettings = DEFAULT_LOAD
) -> DataFrame:
    """Load the filtered, unsplit pairs from the shards at ``location``. Raises if there are no shards or no pairs."""
    rows = read_shards(spark, location, settings.source, settings.strict)
    if settings.strict:
        validation.require_no_invalid_rows(
            validation.select_invalid_rows(validation.validate_rows(rows))
        )
    pairs = validation.parse_pairs_above_threshold(rows, settings.threshold)
    # isEmpty() would open and parse a part of every shard, whereas take() stops at the first task that finds a pair.
    if not pairs.select().take(1):
        raise settings.nothing_kept(
            location, any_loaded=not validation.parse_valid_pairs(rows).isEmpty()
        )
    return pairs


def with_load_numbers(pairs: DataFrame) -> DataFrame:
    """Add ``load_no``, each pair's 1-based row number across all shards in file order."""
    return with_row_number(
        materialize(pairs),
        [],
        ["folder", "file_name", "row_index", "pair_id"],
        "load_no",
    )


def quarantine_invalid_rows(
    rows: DataFrame, out_dir: str, strict: bool = False
) -> DataFrame:
    """Write invalid shard rows to ``<out_dir>/quarantine``. If ``strict``, raise on the first one instead."""
    invalid_rows = validation.select_invalid_rows(validation.validate_rows(rows))
    if strict:
        validation.require_no_invalid_rows(invalid_rows)
    return save_table(invalid_rows, f"{out_dir}/quarantine")


def _check_id_collisions(pairs: DataFrame, strict: bool) -> None:
    """Warn about ``pair_id`` collisions, or raise if ``strict``.

    64-bit ids can collide across billions of rows. Colliding pairs share a split but are indistinguishable in logs.
    """
    if (
        num_collisions := pairs.groupBy("pair_id")
        .count()
        .filter(col("count") > 1)
        .count()
    ):
        if strict:
            raise ValueError(f"{num_collisions} ids belong to more than one pair.")
        log.warning("%d ids belong to more than one pair.", num_collisions)


def build_dataset(
    spark: SparkSession,
    location: str,
    out_dir: str,
    settings: LoadSettings = DEFAULT_LOAD,
) -> BuiltDataset:
    """Validate, filter and split the shards. The text is written once and never shuffled.

    The first pass materializes per-row metadata, which determines the split and the ranks. The second pass writes
    the pairs. Overwrites these outputs under ``out_dir``: ``pairs/split=train``, ``pairs/split=test``,
    ``index`` (each pair's rank, score and turn counts), ``quarantine`` and ``summary.json``.
    """
    rows = read_shards(spark, location, settings.source, settings.strict)
    turn_counts = {f"{name}_turns": size(f"{name}_turns") for name in TURN_LIST_COLUMNS}
    validated = validation.prune_unused_text(
        validation.validate_rows(rows, settings.threshold)
    )
    validated = materialize(validated.withColumns(turn_counts))
    invalid_rows = validation.select_invalid_rows(validated)
    outcome_counts = validation.count_outcomes(validated).first()
    if settings.strict and outcome_counts.invalid:
        validation.require_no_invalid_rows(invalid_rows)
    if not outcome_counts.kept:
        raise settings.nothing_kept(location, any_loaded=outcome_counts.dropped > 0)

    test_size = settings.split.test_size(outcome_counts.kept)
    seed = settings.split.seed
    filtered = validated.filter(col("outcome") == "kept").select(
        "outcome", "pair_id", "score_delta", *turn_counts
    )
    split_label, _ = run_together(
        spark,
        lambda: build_split_label(filtered, settings.split),
        lambda: _check_id_collisions(filtered, settings.strict),
    )
    ranked = with_shuffle_rank(
        filtered,
        count_shuffle_buckets(filtered, "outcome", seed),
        "outcome",
        seed,
        "rank",
    )
    ranked = ranked.withColumns(split_by_rank(col("rank"), test_size))
    split_pairs = validation.parse_pairs_above_threshold(
        rows, settings.threshold
    ).withColumn("split", split_label)
    tables = run_together(
        spark,
        lambda: save_table(split_pairs, f"{out_dir}/pairs", partition_by="split"),
        lambda: save_table(
            ranked.select(
                "pair_id", "split", "split_rank", "score_delta", *turn_counts
            ),
            f"{out_dir}/index",
        ),
        lambda: save_table(invalid_rows, f"{out_dir}/quarantine"),
    )
    counts = {
        **outcome_counts.asDict(),
        "loaded": outcome_counts.kept + outcome_counts.dropped,
        TRAIN: outcome_counts.kept - test_size,
        TEST: test_size,
    }
    HadoopFileSystem(spark).write_json(
        f"{out_dir}/summary.json", {"settings": asdict(settings), "counts": counts}
    )
    log.info("Built %s: %s", out_dir, counts)
    return BuiltDataset(*tables, counts)


def inspect_dataset(
    spark: SparkSession,
    location: str,
    settings: LoadSettings = DEFAULT_LOAD,
    samples: int = 2,
) -> Inspection:
    """Profile the turn and token counts of each split and preview its first ``samples`` pairs."""
    pairs = load_filtered_pairs(spark, location, settings)
    lengths = materialize(pair_lengths(pairs))
    profile, sample_pairs = run_together(
        spark,
        lambda: length_profile(with_split(lengths, settings.split)),
        lambda: take_pairs_per_split(pairs, samples, settings.split, ids=lengths),
    )
    return Inspection(profile, previews(sample_pairs))
