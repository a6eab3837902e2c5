"""Queries that detect train/test leakage and build splits that prevent it."""

from pyspark.sql import DataFrame, SparkSession

from trajkit.operators import leakage
from trajkit.operators.logs import get_latest_scores
from trajkit.operators.split import with_split
from trajkit.plans.versions import save_thread_split
from trajkit.queries import inputs
from trajkit.sources.scratch import new_scratch_path

_ORIGIN = ("folder", "source")


def _classify_test_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    return leakage.classify_leakage(
        with_split(leakage.build_leakage_keys(inputs.pairs(spark, data_dir), *_ORIGIN))
    )


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test pairs whose full content, prompt or thread is also in the train split, per folder and source."""
    return leakage.count_leakage(_classify_test_leakage(spark, data_dir), _ORIGIN)


def accuracy_by_kinship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's reward accuracy on test pairs with and without train/test leakage."""
    scores = get_latest_scores(inputs.table(spark, data_dir, "pair_scores"))
    return leakage.accuracy_by_leakage_type(
        scores, _classify_test_leakage(spark, data_dir)
    )


def thread_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train and test tables that share no comment thread, and return each pair's split assignment."""
    split_pairs = save_thread_split(
        inputs.pairs(spark, data_dir), new_scratch_path(spark, "thread-split")
    )
    return split_pairs.select("pair_id", *_ORIGIN, "split")
