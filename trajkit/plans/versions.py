"""Build train and test tables for several dataset versions at once. A version is a folder of shards.

Each version is split independently, so its test set is the same whether it is loaded alone or with other versions.
A thread-level split instead spans all versions, because they are often derived from the same threads.
"""

from pyspark.sql import DataFrame, SparkSession

from trajkit.operators.leakage import with_thread_split
from trajkit.operators.split import DEFAULT_SPLIT, SplitRule, with_split_per_group
from trajkit.plans.dataset import DEFAULT_LOAD, LoadSettings, load_filtered_pairs
from trajkit.sources.scratch import release_materialized, materialize
from trajkit.sources.tables import save_table


def save_version_splits(
    pairs: DataFrame, out_dir: str, rule: SplitRule = DEFAULT_SPLIT
) -> DataFrame:
    """Write loaded or streamed pairs to ``<out_dir>/pairs/split=train`` and ``split=test``, and return them."""
    return save_table(
        with_split_per_group(pairs, "folder", rule),
        f"{out_dir}/pairs",
        partition_by="split",
    )


def save_thread_split(
    pairs: DataFrame, out_dir: str, rule: SplitRule = DEFAULT_SPLIT
) -> DataFrame:
    """Like ``save_version_splits``, but hold out whole threads to prevent leakage between train and test."""
    return save_table(
        with_thread_split(pairs, rule), f"{out_dir}/pairs", partition_by="split"
    )


def split_versions(
    spark: SparkSession,
    location: str,
    out_dir: str,
    settings: LoadSettings = DEFAULT_LOAD,
) -> DataFrame:
    """Validate and filter the shards in a folder, or in all folders matching a pattern, and save their splits.

    Assigning splits requires a full count, so the pairs are materialised in a scratch table to avoid parsing them again.
    """
    pairs = materialize(load_filtered_pairs(spark, location, settings))
    saved_pairs = save_version_splits(pairs, out_dir, settings.split)
    release_materialized(pairs)
    return saved_pairs
