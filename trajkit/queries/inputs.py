"""Input loaders shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from trajkit.operators.logs import get_diversity_texts
from trajkit.operators.validation import parse_pairs_above_threshold
from trajkit.plans.configured import ConfiguredData
from trajkit.sources.tables import Tables


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Tables(spark, data_dir)[name]


def get_shard_location(spark: SparkSession, data_dir: str) -> str:
    """Return the path of the ``shard_rows`` table, for jobs that read shards directly."""
    return Tables(spark, data_dir).path("shard_rows")


def shard_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw, unparsed shard rows."""
    return table(spark, data_dir, "shard_rows")


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid pairs whose chosen branch has more votes, across all folders and sources."""
    return parse_pairs_above_threshold(shard_rows(spark, data_dir))


def load_configured_data(spark: SparkSession, data_dir: str) -> ConfiguredData:
    """Load the pairs and splits for all training configurations."""
    return ConfiguredData.load(
        table(spark, data_dir, "train_configs"), shard_rows(spark, data_dir)
    )


def texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the diversity generations for all runs."""
    return get_diversity_texts(table(spark, data_dir, "generations"))
