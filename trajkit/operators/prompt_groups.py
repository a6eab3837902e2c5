"""Partition samples by prompt so that their n-grams can be counted without being shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from trajkit.operators.logs import RUN_PAIR_KEY
from trajkit.operators.relational import get_shuffle_partitions
from trajkit.sources.scratch import materialize

MAX_TOKENS_TOGETHER = 100_000
# A task that runs the final aggregation holds more hash tables than a partial one, so give it fewer texts.
_TASKS_PER_PARTITION = 4


def split_skewed_prompts(
    texts: DataFrame, tokens: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``texts`` into those of regular prompts and those of skewed prompts too large for one task.

    The first DataFrame is partitioned by run and prompt, so any grouping that includes those keys needs no further
    shuffle. ``tokens`` is a text's token count, or an upper bound on it.
    """
    prompt_sizes = texts.groupBy(*RUN_PAIR_KEY).agg(
        F.sum(greatest(tokens, lit(1))).alias("tokens")
    )
    skewed_keys = materialize(
        prompt_sizes.filter(col("tokens") > MAX_TOKENS_TOGETHER).select(
            *(col(key).alias(f"_{key}") for key in RUN_PAIR_KEY)
        )
    )
    join_condition = [col(key).eqNullSafe(col(f"_{key}")) for key in RUN_PAIR_KEY]
    num_partitions = _TASKS_PER_PARTITION * get_shuffle_partitions(texts)
    regular_texts = texts.join(skewed_keys, join_condition, "left_anti").repartition(
        num_partitions, *RUN_PAIR_KEY
    )
    return regular_texts, texts.join(skewed_keys, join_condition, "left_semi")
