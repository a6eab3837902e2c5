"""Select the data for each training configuration, parsing the shards once for all configurations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    isnull,
    least,
    lit,
    size,
    struct,
    substring,
    when,
)

from trajkit.functions.keys import DEFAULT_SEED, shuffle_key
from trajkit.functions.numeric import exceeds, or_zero
from trajkit.functions.text import null_to_empty
from trajkit.functions.turns import PREVIEW_CHARS
from trajkit.operators.ranking import (
    count_shuffle_buckets,
    with_shuffle_bucket,
    with_shuffle_rank,
)
from trajkit.operators.skew import join_settings
from trajkit.operators.split import DEFAULT_SPLIT, TEST, TRAIN
from trajkit.operators.validation import validate_rows
from trajkit.sources.schemas import TURN_LIST_COLUMNS
from trajkit.sources.scratch import materialize


def _join_configs(
    configs: DataFrame, rows: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Join rows to configuration settings on ``folder``, filling in defaults for missing settings."""
    settings = configs.select(
        "config_id",
        "folder",
        null_to_empty("source_filter").alias("prefix"),
        or_zero("score_delta_threshold").alias("threshold"),
        coalesce("test_split", lit(DEFAULT_SPLIT.test_share)).alias("test_share"),
        *extra_cols,
    )
    return join_settings(rows, settings, "folder", "pair_id")


def _matches_source() -> Column:
    return col("file_name").startswith(col("prefix"))


def _passes_filters() -> Column:
    return _matches_source() & exceeds(col("score_delta"), col("threshold"))


def _test_size(pair_count: Column) -> Column:
    return least(greatest(ceil(pair_count * col("test_share")), lit(0)), pair_count)


def select_pairs_by_config(
    configs: DataFrame,
    dry_run_results: DataFrame,
    valid_pairs: DataFrame,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the valid pairs that pass each configuration's filters, with ``config_id`` and ``split``.

    ``dry_run_results`` provides the first pair of each train split, which avoids sorting the pairs.
    """
    boundaries = configs.join(
        dry_run_results.select("config_id", "first_train_pair"), "config_id"
    )
    selected = _join_configs(
        boundaries,
        valid_pairs,
        shuffle_key("first_train_pair", seed).alias("train_start"),
    ).filter(_passes_filters())
    split = when(shuffle_key("pair_id", seed) >= col("train_start"), TRAIN).otherwise(
        TEST
    )
    return selected.select("config_id", *valid_pairs.columns, split.alias("split"))


def _summarise_rows(rows: DataFrame) -> DataFrame:
    """Validate shard rows and select only the columns needed for a dry run."""
    summary = struct(
        "pair_id",
        substring(get("prompt_turns", 0).content, 1, PREVIEW_CHARS).alias("opening"),
        struct(
            *(size(f"{name}_turns").alias(name) for name in TURN_LIST_COLUMNS)
        ).alias("turns"),
    )
    return validate_rows(rows).select(
        "pair_id",
        "folder",
        "file_name",
        "score_delta",
        isnull("bad_column").alias("valid"),
        summary.alias("digest"),
    )


def _first_pair_per_split(pairs: DataFrame, sizes: DataFrame, seed: int) -> DataFrame:
    """Return each configuration's first train and test pairs, sorting only the buckets where the splits begin."""
    test_size = col("test_pairs")
    contains_train_start = (col("_before") <= test_size) & (
        test_size < col("_before") + col("_inside")
    )
    bucket_counts = count_shuffle_buckets(pairs, "config_id", seed).join(
        sizes.select("config_id", "test_pairs"), "config_id"
    )
    start_buckets = materialize(
        bucket_counts.filter((col("_before") == 0) | contains_train_start)
    )
    candidates = (
        with_shuffle_bucket(pairs, seed)
        .join(start_buckets, ["config_id", "_bucket"])
        .select("config_id", "pair_id", "digest", "test_pairs")
    )
    rank = col("rank")
    return (
        with_shuffle_rank(candidates, start_buckets, "config_id", seed, "rank")
        .groupBy("config_id")
        .agg(
            F.max(when(rank == test_size + 1, col("digest"))).alias("train"),
            F.max(when((rank == 1) & (test_size > 0), col("digest"))).alias("test"),
        )
    )


def dry_run(configs: DataFrame, rows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return one row per configuration with its split sizes, first pairs and ``status``.

    ``status`` is 'no_files' (its folder is empty), 'no_rows' (no valid row matches its source filter),
    'all_filtered' (no pair exceeds its threshold) or 'ok'. Missing settings use the loader's defaults.
    """
    config_rows = _join_configs(configs, materialize(_summarise_rows(rows)))
    is_valid = col("valid")
    is_selected = is_valid & _passes_filters()
    sizes = (
        config_rows.groupBy("config_id", "test_share")
        .agg(
            count_if(is_valid & _matches_source()).alias("loaded"),
            count_if(is_selected).alias("kept"),
        )
        .withColumn("test_pairs", _test_size(col("kept")))
    )
    status = (
        when(col("loaded").isNull(), "no_files")
        .when(col("loaded") == 0, "no_rows")
        .when(col("kept") == 0, "all_filtered")
        .otherwise("ok")
    )
    return (
        configs.select("config_id")
        .join(sizes, "config_id", "left")
        .join(
            _first_pair_per_split(config_rows.filter(is_selected), sizes, seed),
            "config_id",
            "left",
        )
        .select(
            "config_id",
            status.alias("status"),
            or_zero("loaded").alias("loaded"),
            or_zero("kept").alias("kept"),
            or_zero(col("kept") - col("test_pairs")).alias("train_pairs"),
            or_zero("test_pairs").alias("test_pairs"),
            col("train.pair_id").alias("first_train_pair"),
            col("test.pair_id").alias("first_test_pair"),
            col("train.opening").alias("first_prompt"),
            col("train.turns").alias("first_train_turns"),
            col("test.turns").alias("first_test_turns"),
        )
    )
