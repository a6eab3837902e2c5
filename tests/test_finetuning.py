"""Test fine-tuning against finite differences, log-derived losses and an uninterrupted run, using synthetic turns."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import chat, records, shard_row, write_tables
from trajkit.cli import main
from trajkit.models.checkpoints import CheckpointManager
from trajkit.models.ready_made import BASE_MODEL, Network, chat_networks_to_df
from trajkit.models.tuning import PreferenceLoss, Schedule, SupervisedLoss
from trajkit.operators.losses import with_losses
from trajkit.plans.finetuning import fine_tune, sum_losses
from trajkit.queries import inputs
from trajkit.sources.schemas import SIDES
from trajkit.sources.tables import Tables

PIECES = ["", "", "good", "bad", " ", "a", "answer"]
SETTINGS = [
    ("sigmoid", 0.1, 0.0, 1.0),
    ("hinge", 0.3, 1.0, 0.0),
    ("ipo", 0.3, 0.1, 0.2),
]


def make_network(seed):
    rng = np.random.default_rng(seed)
    return Network(
        PIECES,
        rng.uniform(0.2, 0.8, 3),
        *rng.normal(size=(2, 7, 3)),
        rng.normal(size=7),
    )


def make_feed_batch(num_pairs):
    rng = np.random.default_rng(0)

    def make_side(prompt_len):
        response_ids = rng.integers(0, 7, rng.integers(2, 12)).tolist()
        return {
            "token_ids": [2] * prompt_len + response_ids,
            "prompt_tokens": prompt_len,
        }

    rows = [
        {"config_id": n % 2, "chosen": make_side(n % 4), "rejected": make_side(n % 4)}
        for n in range(num_pairs)
    ]
    return pa.RecordBatch.from_pylist(rows)


@pytest.mark.parametrize(
    "loss",
    [
        SupervisedLoss(),
        *(PreferenceLoss(make_network(1), *params) for params in SETTINGS),
    ],
)
def test_gradients_match_finite_differences(loss):
    model, batch = make_network(0), make_feed_batch(5)

    def perturbed_loss(delta):
        return loss.sums(
            model.with_weights(model.weights + delta), batch, learn=False
        ).loss

    expected = [
        (perturbed_loss(delta) - perturbed_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(model.weights))
    ]
    assert loss.sums(model, batch, learn=True).gradient == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize("settings", SETTINGS)
def test_training_loss_matches_loss_recomputed_from_logs(spark, settings):
    policy = make_network(0)
    reference = make_network(1)
    batch = make_feed_batch(9)
    entries = []
    for pair in batch.to_pylist():
        sides, start = (
            pa.array([pair[side]["token_ids"] for side in SIDES]),
            pair["chosen"]["prompt_tokens"] or 1,
        )
        policy_logps, ref_logps = (
            model.logprobs(sides, [start, start]).to_pylist()
            for model in (policy, reference)
        )
        entry = dict(
            zip(["loss_type", "beta", "rpo_alpha", "ld_alpha"], settings),
            chosen_logprob=sum(policy_logps[0]),
        )
        for side, log_ratios in zip(SIDES, map(np.subtract, policy_logps, ref_logps)):
            head, tail = (
                float(part.sum())
                for part in np.split(log_ratios, [min(map(len, policy_logps))])
            )
            entry |= {
                f"{side}_head": head,
                f"{side}_tail": tail,
                f"{side}_length": len(log_ratios),
            }
        entries.append(entry)
    expected = with_losses(
        spark.createDataFrame(pa.Table.from_pylist(entries))
    ).toPandas()
    actual = PreferenceLoss(reference, *settings).sums(policy, batch, learn=False)
    assert (actual.loss, actual.wins) == (
        pytest.approx(expected.loss.sum()),
        (expected.margin > 0).sum(),
    )


def test_distributed_loss_sums_match_single_batch(spark):
    batch = make_feed_batch(40)
    models = {0: make_network(0), 1: make_network(2)}
    losses = {0: SupervisedLoss(), 1: PreferenceLoss(make_network(1), *SETTINGS[2])}
    actual = sum_losses(
        spark.createDataFrame(pa.table(batch)).repartition(5),
        models,
        losses,
        learn=True,
    )
    for config_id, loss in losses.items():
        expected = loss.sums(
            models[config_id], batch.take(np.arange(config_id, 40, 2)), learn=True
        )
        assert np.hstack(actual[config_id]) == pytest.approx(np.hstack(expected))


def test_learning_rate_warms_up_then_decays():
    rates = list(
        map(
            Schedule(
                learning_rate=1, steps_per_epoch=3, epochs=2, warmup_share=0.3
            ).rate,
            range(1, 7),
        )
    )
    assert rates == pytest.approx([0.5, 1, 1, 0.854, 0.5, 0.146], abs=1e-3)


def test_both_stages_reduce_loss_and_resumed_run_matches_uninterrupted_run(
    spark, tmp_path, monkeypatch, out
):
    config = {
        "config_id": 1,
        "folder": "v0",
        "test_split": 0.25,
        "beta": 0.5,
        "loss_type": "ipo",
        "logging_steps": 1,
    }
    configs = [
        config,
        config | {"config_id": 2, "loss_type": "unheard of"},
        config | {"config_id": 3, "folder": "no"},
    ]
    rows = [
        shard_row(0, rejected=chat("question 0")),
        shard_row(1, prompt=[], chosen=[]),
    ]
    rows += map(shard_row, range(2, 26))
    networks = records(chat_networks_to_df(spark, {BASE_MODEL: make_network(0)}))
    tables = Tables(
        spark,
        write_tables(
            tmp_path, shard_rows=rows, train_configs=configs, networks=networks
        ),
    )
    command = [
        "tune",
        tables.path("shard_rows"),
        tables.folder,
        f"{out}/unbroken",
        "--steps-per-epoch",
        "2",
    ]
    assert main([*command, "--learning-rate", "0.02"]) == 0
    expected = Network.required(
        Tables(spark, f"{out}/unbroken")["networks"], "chat", f"{out}/unbroken/1/final"
    )
    for stage, trained_ids in ("sft", {1, 2}), ("dpo", {1}):
        history = spark.read.parquet(f"{out}/unbroken/{stage}/history").toPandas()
        loss_before, loss_after = (
            history.query("config_id == 1 and split == 'test'").sort_values("step").loss
        )
        assert set(history.config_id) == trained_ids and loss_after < loss_before

    def finish_then_interrupt(
        checkpoints, folder, state, finish=CheckpointManager.finish
    ):
        finish(checkpoints, folder, state)
        if folder.endswith("dpo/checkpoint-1"):
            raise InterruptedError

    monkeypatch.setattr(CheckpointManager, "finish", finish_then_interrupt)
    data = inputs.load_configured_data(spark, tables.folder)
    base = Network.find(tables["networks"], "chat", BASE_MODEL)
    schedule = Schedule(0.02, steps_per_epoch=2, save_every=1, keep_checkpoints=1)
    with pytest.raises(InterruptedError):
        fine_tune(data, tables["train_configs"], base, out, "both", schedule)
    resumed = fine_tune(
        data, tables["train_configs"], base, out, "both", schedule, resume=True
    )
    assert resumed.models[1].weights == pytest.approx(expected.weights)
    assert sorted(row.loss for row in resumed.history.collect()) == pytest.approx(
        sorted(history.loss)
    )
    assert [folder.name for folder in Path(out, "dpo").glob("checkpoint-*")] == [
        "checkpoint-2"
    ]
    with pytest.raises(ValueError, match="other settings"):
        fine_tune(
            data,
            tables["train_configs"],
            base,
            out,
            "both",
            replace(schedule, batch_seed=1),
            resume=True,
        )
