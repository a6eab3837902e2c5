"""A word-level policy trained on preference pairs with the IPO loss, by full-batch gradient descent.

The model has one log-ratio per word, and a branch's score is the mean over its words. The margin (``gap``) between a
pair's two scores is linear in the weights, so each pair is featurized once into per-word coefficients (``part``).
An update is two joins over those feature rows, neither of which shuffles them: one with the weights to compute each
pair's margin, and one with the margins to compute each word's gradient. The model remains a DataFrame throughout.
During training, words are keyed by their 64-bit hash.
"""

import logging
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    count,
    explode_outer,
    lit,
    size,
    when,
    xxhash64,
)

from trajkit.functions.logprobs import ipo_residual
from trajkit.functions.numeric import or_zero, ratio
from trajkit.functions.text import words
from trajkit.functions.turns import branch_turns
from trajkit.models.checkpoints import CheckpointManager
from trajkit.models.scorers import is_small_vocabulary, join_vocabulary
from trajkit.operators.losses import reward_accuracy
from trajkit.operators.relational import explode_columns, repartition_by_keys
from trajkit.operators.split import (
    DEFAULT_SPLIT,
    TEST,
    TRAIN,
    SplitRule,
    build_split_label,
)
from trajkit.parallel import run_together
from trajkit.sources.schemas import SIDES
from trajkit.sources.scratch import cached, materialize
from trajkit.sources.tables import read_parquet, save_table, create_small_dataframe

log = logging.getLogger(__name__)

_WEIGHTS_SCHEMA = "word_id bigint, weight double"
_HISTORY_SCHEMA = "split string, iteration int, pairs bigint, mean_loss double, reward_accuracy double"


@dataclass(frozen=True)
class PolicySettings:
    beta: float = 0.3
    learning_rate: float = 20.0
    updates: int = 10
    keep_checkpoints: int = 5


DEFAULT_POLICY_SETTINGS = PolicySettings()


def _extract_branch_texts(pairs: DataFrame, rule: SplitRule) -> DataFrame:
    texts = (
        array_join(branch_turns(col(side), col("prompt")).content, " ").alias(side)
        for side in SIDES
    )
    branches = materialize(pairs.select("pair_id", *texts))
    return branches.withColumn("in_train", build_split_label(branches, rule) == TRAIN)


def _explode_words(branches: DataFrame) -> DataFrame:
    """Return one row per ``word`` occurrence, with its margin coefficient in ``part``.

    An empty branch yields one row with a null word.
    """
    return (
        repartition_by_keys(branches, "pair_id")
        .select(
            "pair_id",
            "in_train",
            explode_columns(sign=[1, -1], tokens=[words(side) for side in SIDES]),
        )
        .withColumn("part", ratio("sign", size("tokens")))
        .withColumn("word", explode_outer("tokens"))
        .withColumn("word_id", xxhash64("word"))
    )


def _compute_margins(
    features: DataFrame, weights: DataFrame, broadcast: bool, beta: float
) -> DataFrame:
    """Compute each pair's margin (``gap``) under the weights, and its ``residual`` from the IPO target."""
    return (
        join_vocabulary(features, weights, "word_id", broadcast, ["pair_id"])
        .groupBy("pair_id", "in_train")
        .agg(or_zero(F.sum(col("part") * col("weight"))).alias("gap"))
        .withColumn("residual", ipo_residual(col("gap"), lit(beta)))
    )


def _collect_metrics(gaps: DataFrame, iteration: int) -> list[dict]:
    by_split = gaps.groupBy(
        when(col("in_train"), TRAIN).otherwise(TEST).alias("split")
    ).agg(
        count("*").alias("pairs"),
        avg(col("residual") ** 2).alias("mean_loss"),
        reward_accuracy(col("gap")),
    )
    return [{"iteration": iteration, **row.asDict()} for row in by_split.collect()]


def _apply_gradient_step(
    features: DataFrame, weights: DataFrame, gaps: DataFrame, step_size: float
) -> DataFrame:
    """Return the weights minus ``step_size`` times the gradient of the summed training loss."""
    residuals = (
        gaps.filter("in_train").select("pair_id", "residual").hint("shuffle_hash")
    )
    delta = -2 * step_size * col("residual") * col("part")
    deltas = features.join(residuals, "pair_id").select(
        "word_id", delta.alias("weight")
    )
    return (
        deltas.unionByName(weights)
        .groupBy("word_id")
        .agg(F.sum("weight").alias("weight"))
    )


def fit_policy(
    pairs: DataFrame,
    out_dir: str,
    settings: PolicySettings = DEFAULT_POLICY_SETTINGS,
    rule: SplitRule = DEFAULT_SPLIT,
    resume_from: str | None = None,
) -> DataFrame:
    """Train on the train split and return both splits' loss and accuracy after 0, 1, 2, ... updates.

    A checkpoint is saved after each update. The final model is saved to ``<out_dir>/final`` as a table of ``word`` and
    ``weight``. Resuming from a checkpoint gives the same model and history as an uninterrupted run.
    """
    spark = pairs.sparkSession
    checkpoints = CheckpointManager(spark, out_dir, settings.keep_checkpoints)
    state = (
        checkpoints.resume(resume_from) if resume_from else {"step": 0, "history": []}
    )
    if state["step"] > settings.updates:
        raise ValueError(f"{resume_from} is already past update {settings.updates}.")
    history = state["history"]
    weights = read_parquet(
        spark, _WEIGHTS_SCHEMA, [f"{resume_from}/weights"] if resume_from else []
    )

    branches = _extract_branch_texts(pairs, rule)
    step_size = settings.learning_rate / max(branches.filter("in_train").count(), 1)
    occurrences = _explode_words(branches)
    vocabulary = materialize(
        occurrences.filter("in_train").select("word").dropna().distinct()
    )
    broadcast = is_small_vocabulary(vocabulary)
    # Sort by word ID for cache locality: consecutive lookups and sums over the large vocabulary hit the same entry.
    with cached(
        occurrences.select(
            "pair_id", "in_train", "word_id", "part"
        ).sortWithinPartitions("word_id")
    ) as features:
        for step in range(state["step"], settings.updates):
            gaps = _compute_margins(features, weights, broadcast, settings.beta)
            checkpoint_dir = checkpoints.begin(step + 1)
            save_update = partial(
                save_table,
                _apply_gradient_step(features, weights, gaps, step_size),
                f"{checkpoint_dir}/weights",
            )
            metrics, weights = run_together(
                spark, partial(_collect_metrics, gaps, step), save_update
            )
            history += metrics
            checkpoints.finish(
                checkpoint_dir, {"settings": asdict(settings), "history": history}
            )
            log.info("Before update %d: %s", step + 1, metrics)
        history += _collect_metrics(
            _compute_margins(features, weights, broadcast, settings.beta),
            settings.updates,
        )

    word_weights = vocabulary.join(weights, xxhash64("word") == col("word_id")).select(
        "word", "weight"
    )
    save_table(word_weights, f"{out_dir}/final")
    return create_small_dataframe(spark, history, _HISTORY_SCHEMA)
