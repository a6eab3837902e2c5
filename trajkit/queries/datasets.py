"""Queries that load, validate and profile preference pairs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import element_at, size

from trajkit.operators import conversations, profiles, validation
from trajkit.operators.configurations import dry_run
from trajkit.operators.split import take_pairs_per_split, with_split, with_split_rank
from trajkit.plans.dataset import (
    build_dataset,
    inspect_dataset,
    quarantine_invalid_rows,
)
from trajkit.plans.feeds import export_first_turns
from trajkit.queries import inputs
from trajkit.sources.schemas import SIDES
from trajkit.sources.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)


def dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the train and test tables and return one row per stored pair with its split, rank and turn counts."""
    return build_dataset(
        spark,
        inputs.get_shard_location(spark, data_dir),
        new_scratch_path(spark, "dataset"),
    ).index


def dataset_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distributions of turns and estimated tokens per split, and log previews of the first pairs."""
    inspection = inspect_dataset(spark, inputs.get_shard_location(spark, data_dir))
    for preview in inspection.previews.collect():
        log.info("%s", preview)
    return inspection.profile


def training_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training configuration's split sizes and first pairs, or the reason it cannot start."""
    results = materialize(
        dry_run(
            inputs.table(spark, data_dir, "train_configs"),
            inputs.shard_rows(spark, data_dir),
        )
    )
    turn_count_columns = ("first_train_turns", "first_test_turns")
    for configuration in results.select(
        "config_id", "status", *turn_count_columns
    ).toLocalIterator():
        log.info("%s", configuration)
    return results.drop(*turn_count_columns)


def shard_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid shard rows and return each row's origin, first invalid column and failure reason."""
    quarantined_rows = quarantine_invalid_rows(
        inputs.shard_rows(spark, data_dir), new_scratch_path(spark, "validation")
    )
    return quarantined_rows.select(*validation.ORIGIN_COLUMNS, "bad_column", "reason")


def parse_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid shard rows into one row per turn, keeping only each turn's role and content."""
    return conversations.explode_pair_turns(
        validation.parse_valid_pairs(inputs.shard_rows(spark, data_dir)), ["pair_id"]
    )


def shard_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid, kept and dropped rows per shard file."""
    validated_rows = validation.validate_rows(inputs.shard_rows(spark, data_dir))
    return validation.count_outcomes(validated_rows, "folder", "file_name", "source")


def first_turn_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each side's first assistant reply, skipping pairs that lack one on either side and logging their count."""
    truncated_pairs, skipped_count = export_first_turns(
        inputs.pairs(spark, data_dir), new_scratch_path(spark, "first-turns")
    )
    log.info("%d pairs lack an assistant turn in a branch.", skipped_count)
    return truncated_pairs.select(
        "pair_id",
        (size("chosen_first") - 1).alias("prompt_turns"),
        *(f"{side}_turn_no" for side in SIDES),
        *(
            element_at(f"{side}_first", -1).content.alias(f"{side}_reply")
            for side in SIDES
        ),
    )


def assistant_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the human replies with their rank within each split."""
    replies = conversations.extract_human_replies(inputs.pairs(spark, data_dir))
    return with_split_rank(replies, name="doc_rank").select(
        "pair_id", "split", "doc_rank", "reply"
    )


def prefix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each side consists of the prompt followed by a branch, per folder and source."""
    return profiles.count_prefix_relations(
        validation.parse_valid_pairs(inputs.shard_rows(spark, data_dir))
    )


def context_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs that fit each context length and the tokens that would be truncated, per split and source."""
    token_count_columns = profiles.token_counts()
    lengths = materialize(
        inputs.pairs(spark, data_dir)
        .withColumns(token_count_columns)
        .select("pair_id", "source", *token_count_columns)
    )
    return profiles.truncation_stats(with_split(lengths))


def sample_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return truncated previews of the first two pairs of each split."""
    return conversations.previews(
        take_pairs_per_split(inputs.pairs(spark, data_dir), 2)
    )


def eval_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic sample of 500 test pairs used for expensive model calls."""
    sample = conversations.select_evaluation_sample(inputs.pairs(spark, data_dir))
    return sample.select(
        "pair_id", "eval_rank", "for_samples", "for_diversity", "first_turn_skipped"
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs retained per source at each candidate score margin threshold."""
    return profiles.retention_by_threshold(
        validation.parse_valid_pairs(inputs.shard_rows(spark, data_dir))
    )


def length_bias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether the chosen branch tends to be longer than the rejected one, per folder and source."""
    return profiles.length_bias(inputs.pairs(spark, data_dir))


def dataset_version_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distributions of length and score margin per source, per folder and overall."""
    return profiles.version_profile(inputs.pairs(spark, data_dir))


def approx_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile token lengths per source in a single pass, using approximate quartiles."""
    return profiles.sketched_length_profile(inputs.pairs(spark, data_dir))
