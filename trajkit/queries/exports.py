"""Queries that export pairs for training and upload. Each export returns the data read back from its output files."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size

from trajkit.functions.turns import content_length
from trajkit.models.ready_made import BASE_MODEL, Network
from trajkit.operators.conversations import (
    explode_pair_turns,
    explode_turns,
    with_sft_messages,
)
from trajkit.operators.relational import explode_columns
from trajkit.operators.split import with_split
from trajkit.operators.validation import parse_pairs_above_threshold
from trajkit.plans import tokenized
from trajkit.plans.configured import export_configured_feeds, read_configured_feed
from trajkit.plans.feeds import FEEDS, PREFERENCE_FEED, SFT_FEED, Feed, prepare_feeds
from trajkit.queries import inputs
from trajkit.sources.files import HadoopFileSystem
from trajkit.sources.manifest import list_files, build_manifest
from trajkit.sources.schemas import SIDES, TURN_LIST_COLUMNS
from trajkit.sources.scratch import new_scratch_path
from trajkit.sources.shards import read_pieces, write_shards


def _export_and_read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    folder = new_scratch_path(spark, "feed")
    feed.write(with_split(inputs.pairs(spark, data_dir)), folder)
    return feed.read(spark, folder)


def _sizes(turn_list_columns: Sequence[str]) -> dict[str, Column]:
    return {
        "turns": sum(size(name).cast("long") for name in turn_list_columns),
        "chars": sum(content_length(col(name)) for name in turn_list_columns),
    }


def sft_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SFT conversations as JSON Lines and return one row per message."""
    return explode_turns(
        _export_and_read_feed(spark, data_dir, SFT_FEED),
        "messages",
        ["pair_id", "split"],
    )


def preference_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the preference records with the prompt prefix stripped from both sides, and return one row per turn."""
    return explode_pair_turns(
        _export_and_read_feed(spark, data_dir, PREFERENCE_FEED), ["pair_id", "split"]
    )


def sft_messages_single_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SFT conversations that contain the prompt once, whether or not the stored sides include it."""
    messages = with_sft_messages(inputs.pairs(spark, data_dir), single_prefix=True)
    turns = explode_turns(messages, "messages", ["pair_id", "prompt_added"])
    return turns.select("pair_id", "turn_no", "role", "content", "prompt_added")


def two_stage_feed_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the SFT feed, then resume with both stages, and return the size of each stage and split."""
    shard_location = inputs.get_shard_location(spark, data_dir)
    out_dir = new_scratch_path(spark, "feeds")
    prepare_feeds(spark, shard_location, out_dir, "sft")
    record_sizes = (
        records.withColumns({"stage": lit(stage), **_sizes(FEEDS[stage].lists)}).drop(
            *FEEDS[stage].lists
        )
        for stage, records in prepare_feeds(
            spark, shard_location, out_dir, "both"
        ).items()
    )
    return (
        reduce(DataFrame.unionByName, record_sizes)
        .groupBy("stage", "split")
        .agg(
            count("*").alias("records"),
            F.sum("turns").alias("turns"),
            F.sum("chars").alias("chars"),
        )
    )


def configured_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both feeds for each training configuration using its own settings, and return the size of each record."""
    out_dir = new_scratch_path(spark, "configured-feeds")
    export_configured_feeds(inputs.load_configured_data(spark, data_dir), out_dir)
    record_sizes = (
        read_configured_feed(spark, out_dir, stage)
        .withColumns(_sizes(feed.lists))
        .select("config_id", "stage", "pair_id", "split", "turns", "chars")
        for stage, feed in FEEDS.items()
    )
    return reduce(DataFrame.unionByName, record_sizes)


def _export_with_base_model(
    spark: SparkSession, data_dir: str, write: Callable, read: Callable
) -> DataFrame:
    model = Network.find(inputs.table(spark, data_dir, "networks"), "chat", BASE_MODEL)
    folder = new_scratch_path(spark, "base-model-feed")
    if model is None:
        HadoopFileSystem(spark).make_folder(folder)
    else:
        write(with_split(inputs.pairs(spark, data_dir)), folder, lambda: model)
    exploded_sides = explode_columns(side=SIDES, record=[col(side) for side in SIDES])
    return (
        read(spark, folder)
        .select("pair_id", "split", exploded_sides)
        .select("pair_id", "side", "split", "record.*")
    )


def tokenized_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the preference feed as base model token ids and return one row per side, or none if the model is missing."""
    return _export_with_base_model(
        spark, data_dir, tokenized.write_tokenized_feed, tokenized.read_tokenized_feed
    )


def reference_logprob_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each side's summed log-probability under the frozen base model and return one row per side."""
    return _export_with_base_model(
        spark,
        data_dir,
        tokenized.write_reference_logprobs,
        tokenized.read_reference_logprobs,
    )


def shard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the filtered pairs as new crawler shards, reload them and return one row per pair."""
    folder = write_shards(
        inputs.pairs(spark, data_dir), new_scratch_path(spark, "export")
    )
    reloaded = parse_pairs_above_threshold(
        read_pieces(build_manifest(list_files(spark, folder)))
    ).withColumns(_sizes(TURN_LIST_COLUMNS))
    return reloaded.select(
        "pair_id",
        "source",
        col("file_name").alias("out_file"),
        "score_delta",
        "turns",
        "chars",
    )
