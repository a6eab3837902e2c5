"""Fine-tune a chat model per training configuration: SFT on the chosen conversations, then DPO on the preferences.

Pairs are tokenised once and stored partitioned by batch, so an epoch reads them once regardless of its step count.
In each step, every task sums the gradients of its partition for all configurations at once. The partial sums are merged
with a two-level tree reduce, so only one vector per configuration reaches the driver. Pairs are repartitioned by id to
avoid skew from any one configuration or source. The models must be small enough for each task to hold a copy.
"""

import logging
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, pmod, size, when, xxhash64

from trajkit.models.checkpoints import CheckpointManager
from trajkit.models.tuning import (
    Learner,
    Loss,
    PreferenceLoss,
    Schedule,
    LossSums,
    SupervisedLoss,
    TrainableModel,
)
from trajkit.operators.relational import tree_reduce_by_key, repartition_by_keys
from trajkit.operators.runs import OK
from trajkit.operators.split import TEST, TRAIN
from trajkit.plans.configured import ConfiguredData
from trajkit.plans.tokenized import CONTEXT_LENGTH, tokenize_pairs
from trajkit.sources.schemas import SIDES
from trajkit.sources.scratch import new_scratch_path
from trajkit.sources.tables import read_parquet, save_table, create_small_dataframe

log = logging.getLogger(__name__)

SUPERVISED, PREFERENCE = "sft", "dpo"
STAGES = {
    SUPERVISED: [SUPERVISED],
    PREFERENCE: [PREFERENCE],
    "both": [SUPERVISED, PREFERENCE],
}
DEFAULT_SCHEDULE = Schedule()
# Limit on the total weight count, since all models in a call are serialised to every task.
MAX_WEIGHTS = 8_000_000

_HELD_OUT_BATCH = -1
_LEARNER_SCHEMA = "config_id bigint, weights array<double>, mean array<double>, square array<double>, updates int"
_HISTORY_SCHEMA = "config_id bigint, split string, step int, pairs bigint, loss double, reward_accuracy double"


@dataclass(frozen=True)
class FineTuneResult:
    """A stage's final ``models``, keyed by configuration, and its training ``history``.

    The history has one 'train' row per step, computed on the batch before the update, and a 'test' row for the full
    test split at the start, at each evaluation interval and at the end. Rows are omitted where a configuration has no pairs.
    """

    models: dict[int, TrainableModel]
    history: DataFrame


def _merge_partial_sums(parts: pa.Table) -> pa.Table:
    return pa.table(
        {"config_id": parts["config_id"][:1], "sums": [sum(parts["sums"].to_numpy())]}
    )


def sum_losses(
    feed: DataFrame,
    models: Mapping[int, TrainableModel],
    losses: Mapping[int, Loss],
    learn: bool,
) -> dict[int, LossSums]:
    """Aggregate loss sums per configuration over a tokenised feed, using each configuration's model and loss."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for config_id in batch["config_id"].unique().to_pylist():
                rows = batch.filter(pc.equal(batch["config_id"], config_id))
                totals[config_id] = totals.get(config_id, 0) + np.hstack(
                    losses[config_id].sums(models[config_id], rows, learn)
                )
        for config_id, total in totals.items():
            yield pa.record_batch({"config_id": [config_id], "sums": [total]})

    partial_sums = feed.filter(col("config_id").isin(*losses)).mapInArrow(
        sum_partition, "config_id bigint, sums array<double>"
    )
    merged = tree_reduce_by_key(
        partial_sums, "config_id", _merge_partial_sums
    ).toArrow()
    totals = zip(merged["config_id"].to_pylist(), merged["sums"].to_numpy())
    return {config_id: LossSums(*total[:4], total[4:]) for config_id, total in totals}


def _assign_batches(
    pairs: DataFrame,
    base_model: TrainableModel,
    schedule: Schedule,
    context_length: int,
) -> DataFrame:
    """Tokenise pairs and batch the train split by hashing pair id and seed, so a resumed run gets the same batches."""
    keys = ["config_id", "pair_id"]
    feed = tokenize_pairs(
        repartition_by_keys(pairs, *keys), lambda: base_model, context_length, keys
    )
    hash_bucket = pmod(
        xxhash64("pair_id", lit(schedule.batch_seed)), schedule.steps_per_epoch
    )
    batch = (
        when(col("split") == TRAIN, hash_bucket)
        .otherwise(_HELD_OUT_BATCH)
        .alias("batch")
    )
    return save_table(
        feed.select("config_id", *SIDES, batch),
        new_scratch_path(pairs.sparkSession, "batches"),
        "batch",
    )


def _filter_trainable_pairs(feed: DataFrame, stage: str) -> DataFrame:
    """Drop pairs where a side used by this stage has no target tokens left after truncation to the context length."""
    if stage == SUPERVISED:
        return feed.filter(size("chosen.token_ids") > 1).drop("rejected")
    min_length = least(*(size(f"{side}.token_ids") for side in SIDES))
    return feed.filter(min_length > greatest("chosen.prompt_tokens", lit(1)))


def _build_preference_losses(
    configs: DataFrame, reference_models: Mapping[int, TrainableModel]
) -> dict[int, Loss]:
    settings = configs.filter(col("config_id").isin(*reference_models)).fillna(
        {"rpo_alpha": 0.0, "ld_alpha": 1.0}
    )
    losses = {}
    for config_id, *loss_params in settings.select(
        "config_id", "loss_type", "beta", "rpo_alpha", "ld_alpha"
    ).collect():
        try:
            losses[config_id] = PreferenceLoss(
                reference_models[config_id], *loss_params
            )
        except ValueError as error:
            log.warning(
                "Configuration %d cannot learn preferences. %s", config_id, error
            )
    return losses


def _save_learners(
    spark: SparkSession, learners: Mapping[int, Learner], checkpoint_dir: str
) -> None:
    rows = [
        {"config_id": config_id, "weights": learner.model.weights, **vars(learner)}
        for config_id, learner in learners.items()
    ]
    save_table(
        create_small_dataframe(spark, rows, _LEARNER_SCHEMA),
        f"{checkpoint_dir}/learners",
    )


def _load_learners(
    spark: SparkSession, models: Mapping[int, TrainableModel], checkpoint_dir: str
) -> dict[int, Learner]:
    return {
        config_id: Learner(
            models[config_id].with_weights(np.array(weights)),
            np.array(mean),
            np.array(square),
            updates,
        )
        for config_id, weights, mean, square, updates in read_parquet(
            spark, _LEARNER_SCHEMA, [f"{checkpoint_dir}/learners"]
        ).collect()
    }


def _train(
    feed: DataFrame,
    models: Mapping[int, TrainableModel],
    losses: Mapping[int, Loss],
    out_dir: str,
    schedule: Schedule,
    resume: bool,
) -> tuple[dict[int, TrainableModel], list[dict]]:
    spark = feed.sparkSession
    settings = asdict(schedule) | {"configurations": sorted(losses)}
    checkpoints = CheckpointManager(spark, out_dir, schedule.keep_checkpoints)
    learners, completed_steps, history = (
        {config_id: Learner.starting(models[config_id]) for config_id in losses},
        0,
        [],
    )
    if resume and (latest_checkpoint := checkpoints.latest()):
        state = checkpoints.resume(latest_checkpoint)
        if state["settings"] != settings:
            raise ValueError(
                f"{latest_checkpoint} was written under other settings: {state['settings']}."
            )
        learners, completed_steps, history = (
            _load_learners(spark, models, latest_checkpoint),
            state["step"],
            state["history"],
        )

    def get_current_models() -> dict[int, TrainableModel]:
        return {config_id: learner.model for config_id, learner in learners.items()}

    def evaluate_batch(split: str, step: int, batch: int) -> dict[int, LossSums]:
        totals = sum_losses(
            feed.filter(col("batch") == batch),
            get_current_models(),
            losses,
            learn=split == TRAIN,
        )
        for config_id, sums in sorted(totals.items()):
            metrics = {
                "pairs": int(sums.pairs),
                "loss": sums.loss / sums.units,
                "reward_accuracy": sums.wins / sums.pairs,
            }
            history.append(
                {"config_id": config_id, "split": split, "step": step, **metrics}
            )
        return totals

    if not completed_steps:
        evaluate_batch(TEST, 0, _HELD_OUT_BATCH)
    for step in range(completed_steps + 1, schedule.steps + 1):
        for config_id, sums in evaluate_batch(
            TRAIN, step, (step - 1) % schedule.steps_per_epoch
        ).items():
            learners[config_id] = learners[config_id].updated(
                sums.gradient / sums.units, schedule.rate(step), schedule
            )
        if step % schedule.evaluate_every == 0 or step == schedule.steps:
            evaluate_batch(TEST, step, _HELD_OUT_BATCH)
        if step % schedule.save_every == 0 or step == schedule.steps:
            _save_learners(spark, learners, checkpoint_dir := checkpoints.begin(step))
            checkpoints.finish(
                checkpoint_dir, {"settings": settings, "history": history}
            )
            log.info("Saved %s.", checkpoint_dir)
    return get_current_models(), history


def fine_tune(
    data: ConfiguredData,
    configs: DataFrame,
    base_model: TrainableModel,
    out_dir: str,
    stage: str = "both",
    schedule: Schedule = DEFAULT_SCHEDULE,
    resume: bool = False,
    context_length: int = CONTEXT_LENGTH,
) -> FineTuneResult:
    """Fine-tune a copy of ``base_model`` for each runnable configuration and return the last stage's result.

    The preference stage uses the supervised model as both its initial and reference model, or ``base_model`` if it
    runs alone. It skips configurations with invalid loss settings and logs a warning. Each stage writes its checkpoints
    and ``history`` under ``<out_dir>/<stage>``. With ``resume``, each stage continues from its latest checkpoint and
    produces the same result as an uninterrupted run.
    """
    spark = configs.sparkSession
    runnable_configs = data.outcomes.filter(col("status") == OK).select("config_id")
    if runnable_configs.count() * len(base_model.weights) > MAX_WEIGHTS:
        raise ValueError(
            "These models are too large to travel with the tasks. Take one configuration at a time."
        )
    models = {row.config_id: base_model for row in runnable_configs.collect()}
    feed = _assign_batches(data.pairs, base_model, schedule, context_length)
    for name in STAGES[stage]:
        losses = (
            dict.fromkeys(models, SupervisedLoss())
            if name == SUPERVISED
            else _build_preference_losses(configs, models)
        )
        models, history_rows = _train(
            _filter_trainable_pairs(feed, name),
            models,
            losses,
            f"{out_dir}/{name}",
            schedule,
            resume,
        )
        history = create_small_dataframe(spark, history_rows, _HISTORY_SCHEMA)
        if name == SUPERVISED:
            history = history.drop("reward_accuracy")
        history = save_table(history, f"{out_dir}/{name}/history")
    return FineTuneResult(models, history)
