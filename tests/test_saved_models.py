"""Test the jobs that run saved networks against a token-by-token Python reference implementation."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import chat, records
from tests.test_ready_made import reference_tokenize
from trajkit.cli import main
from trajkit.models.ready_made import BASE_MODEL, TEXT_ENCODER, TONE_CLASSIFIER, Network
from trajkit.operators.conversations import with_first_turns, without_repeated_prompt
from trajkit.operators.inference import SAMPLING_PARAMS
from trajkit.operators.split import with_split
from trajkit.queries import exports, inputs, networks
from trajkit.sources.schemas import SIDES
from trajkit.sources.tables import Tables

RUN = {"baseline": True, "model_name": BASE_MODEL, "best_of_n": 0}
RUNS = {
    "ok": [
        RUN,
        RUN | {"reward_model": "judge", "best_of_n": 3},
        RUN | {"baseline": False, "checkpoint_path": "tuned"},
    ],
    "no_model": [
        RUN
        | {
            "baseline": False,
            "checkpoint_path": "tuned/",
            "reward_model": "lost",
            "best_of_n": 2,
        }
    ],
    "no_judge": [RUN | {"reward_model": "tuned", "best_of_n": 2}],
    "bad_best_of_n": [RUN | {"best_of_n": 2}],
}


class ReferenceNetwork:
    def __init__(self, row):
        self.pieces = row["pieces"]
        self.decay = np.array(row["decay"])
        self.bias = np.array(row["bias"])
        self.embedding, self.head = (
            np.reshape(row[name], (-1, len(self.decay)))
            for name in ("embedding", "head")
        )

    def tokens(self, turns):
        texts = (f"{turn['role'] or ''}:\n{turn['content'] or ''}" for turn in turns)
        return [
            token
            for text in texts
            for token in [*reference_tokenize(self.pieces, text), 1]
        ]

    def outputs(self, tokens):
        states = [0 * self.decay]
        for token in tokens:
            states.append(self.decay * states[-1] + self.embedding[token])
        return np.tanh(states) @ self.head.T + self.bias

    def logprobs(self, tokens):
        logits = self.outputs(tokens)[:-1]
        return logits[range(len(tokens)), tokens] - np.log(np.exp(logits).sum(axis=1))

    def likelihood(self, turns):
        tokens = self.tokens(turns)[:4096]
        token_logprobs = [
            logprob
            for token, logprob in zip(tokens[1:], self.logprobs(tokens)[1:])
            if token != 1
        ]
        return np.mean(token_logprobs or [np.nan])

    def reward(self, turns):
        return self.outputs(self.tokens(turns)[:4096])[-1, 0]


@pytest.fixture(scope="module")
def tables(spark, awkward_dir, tmp_path_factory):
    """Write the edge-case shards with a base model, a checkpoint, a reward model, and valid and invalid run configs."""
    source = Tables(spark, awkward_dir)
    tables = Tables(spark, str(tmp_path_factory.mktemp("saved")))
    older, base = sorted(
        records(source["networks"].filter("kind = 'chat'")),
        key=lambda row: row["network_id"],
    )
    reward_model = older | {
        "kind": "reward",
        "model_path": "judge",
        "head": older["head"][:3],
        "bias": [0.5],
    }
    runs = [
        run | {"run_id": run_id}
        for run_id, run in enumerate(run for group in RUNS.values() for run in group)
    ]
    tone = older | {
        "kind": "tone",
        "model_path": TONE_CLASSIFIER,
        "head": older["head"][:6],
        "bias": [0.1, -0.1],
    }
    encoder = tone | {"kind": "features", "model_path": TEXT_ENCODER}
    rows_by_table = {
        "networks": [
            base,
            older | {"model_path": "tuned"},
            reward_model,
            tone,
            encoder,
        ],
        "eval_runs": runs,
    }
    rows_by_table["generations"] = records(source["generations"])
    for name, rows in (
        rows_by_table | {"shard_rows": records(source["shard_rows"])}
    ).items():
        pq.write_table(
            pa.Table.from_pylist(rows, pq.read_schema(source.path(name))),
            tables.path(name),
        )
    return tables


@pytest.fixture(scope="module")
def plain(tables):
    return {
        row["model_path"]: ReferenceNetwork(row) for row in records(tables["networks"])
    }


@pytest.fixture(scope="module")
def pairs(spark, tables):
    return with_split(inputs.pairs(spark, tables.folder))


def test_accuracies_match_per_pair_reference_scores(spark, tables, plain, pairs):
    def compute_metrics(score_fn, chosen, rejected):
        deltas = np.array(
            [
                score_fn(pair[chosen]) - score_fn(pair[rejected])
                for pair in test_pairs
                if pair[chosen] is not None
            ]
        )
        return len(deltas), (deltas > 1e-9).mean(), deltas.mean()

    test_pairs = records(with_first_turns(pairs.filter("split = 'test'")))
    base, tuned = (
        compute_metrics(plain[path].likelihood, *SIDES)[:2]
        for path in (BASE_MODEL, "tuned")
    )
    reward = plain["judge"].reward
    reward_metrics = *compute_metrics(reward, *SIDES)[1:], *compute_metrics(
        reward, "chosen_first", "rejected_first"
    )
    expected = [
        (*base, *[None] * 5),
        (*base, *reward_metrics),
        (*tuned, *[None] * 5),
        *[[None] * 7] * 3,
    ]
    actual = sorted(networks.evaluate_saved_models(spark, tables.folder).collect())
    assert [row.status for row in actual] == [
        status for status, group in RUNS.items() for _ in group
    ]
    assert [list(row[2:]) for row in actual] == [
        pytest.approx(list(values)) for values in expected
    ]


def test_reference_logprob_sums_match_per_side_scores(spark, tables, plain, pairs):
    actual = {
        row[:3]: row[3:]
        for row in exports.reference_logprob_export(spark, tables.folder).collect()
    }
    model = plain[BASE_MODEL]
    for pair in records(without_repeated_prompt(pairs)):
        prompt = model.tokens(pair["prompt"])
        side_logprobs = [
            model.logprobs((prompt + model.tokens(pair[side]))[:2048])[
                max(len(prompt), 1) :
            ]
            for side in SIDES
        ]
        for side, logprobs in zip(SIDES, side_logprobs):
            expected = (
                len(logprobs),
                logprobs.sum(),
                logprobs[: min(map(len, side_logprobs))].sum(),
            )
            assert actual.pop((pair["pair_id"], side, pair["split"])) == pytest.approx(
                expected
            )
    assert not actual


def test_candidates_follow_nucleus_sampling_and_are_ranked_by_reward_model(
    spark, tables, plain, pairs
):
    prompts = {
        pair["pair_id"]: pair["prompt"]
        for pair in records(pairs.filter("split = 'test'"))
    }
    model = plain[BASE_MODEL]
    groups = defaultdict(list)
    top_probs = []
    top_hits = 0
    for row in networks.best_of_n_generation(spark, tables.folder).collect():
        prompt, sampled_ids = prompts[row.pair_id], row.token_ids
        assert 1 not in sampled_ids[:-1] and (
            sampled_ids[-1] == 1 or len(sampled_ids) == 512
        )
        assert row.reply == "".join(model.pieces[token] for token in sampled_ids)
        assert row.score == pytest.approx(
            plain["judge"].reward(prompt + chat(row.reply, first="assistant"))
        )
        groups[row.run_id, row.pair_id].append((-row.score, row.sample_no, row.place))
        context_ids = [
            *model.tokens(prompt),
            *reference_tokenize(model.pieces, "assistant:\n"),
        ][:2048]
        for token, weights in zip(
            sampled_ids,
            np.exp(model.outputs(context_ids + sampled_ids)[len(context_ids) :] / 0.8),
        ):
            order = np.argsort(-weights)
            nucleus = order[
                : np.searchsorted(weights[order].cumsum(), 0.95 * weights.sum()) + 1
            ]
            assert token in nucleus
            top_probs.append(weights.max() / weights[nucleus].sum())
            top_hits += token == order[0]
    assert groups.keys() == {(1, pair_id) for pair_id in prompts}
    assert all(
        [rank for *_, rank in sorted(group)] == [1, 2, 3] for group in groups.values()
    )
    assert (
        len(top_probs) > 500
        and abs(top_hits - sum(top_probs))
        < 5 * sum(p * (1 - p) for p in top_probs) ** 0.5
    )


def test_reply_is_deterministic_per_seed_regardless_of_batching(tables):
    # The prompt is synthetic.
    model = Network.find(tables["networks"], "chat", BASE_MODEL)
    prompts = pa.array([chat("a b c")] * 9)
    full_batch = model.reply(prompts, np.arange(9), SAMPLING_PARAMS["best_of_n"])[
        0
    ].to_pylist()
    assert (
        model.reply(prompts[6:], np.arange(6, 9), SAMPLING_PARAMS["best_of_n"])[
            0
        ].to_pylist()
        == full_batch[6:]
    )
    assert len(set(map(tuple, full_batch))) > 6


def test_only_runs_with_available_networks_generate_replies(spark, tables, pairs):
    replies_df = networks.neural_reply_generation(spark, tables.folder)
    num_prompts = pairs.filter("split = 'test'").count()
    counts = {
        (run, kind): count / num_prompts
        for run, kind, count in replies_df.groupBy("run_id", "kind").count().collect()
    }
    assert counts == {
        (0, "sample"): 1,
        (1, "sample"): 1,
        (1, "best_of_n"): 3,
        (2, "sample"): 1,
    }


def test_all_score_logs_match_per_text_reference_inference(spark, tables, plain, pairs):
    test_pairs = {
        pair["pair_id"]: pair
        for pair in records(with_first_turns(pairs.filter("split = 'test'")))
    }
    replies = {row["gen_id"]: row for row in records(tables["generations"])}
    logs = defaultdict(list)
    for row in networks.neural_model_scoring(spark, tables.folder).collect():
        logs[row.log].append(row)

    def build_conversation(pair_id, reply):
        return [*test_pairs[pair_id]["prompt"], *chat(reply, first="assistant")]

    def compute_outputs(path, gen_id):
        return plain[path].outputs(
            [*reference_tokenize(plain[path].pieces, replies[gen_id]["reply"] or "")][
                :512
            ]
        )[-1]

    assert len(logs) == 5 and len(logs["eval_logprobs"]) == 3 * 2 * len(test_pairs)
    for row in (row for row in logs["eval_logprobs"] if row.value is not None):
        model = plain["tuned" if row.run_id == 2 else BASE_MODEL]
        side = row.subject.removesuffix("_logprob")
        assert row.value == pytest.approx(
            model.likelihood(test_pairs[row.pair_id][side]), nan_ok=True
        )
    for row in (row for row in logs["pair_scores"] if row.subject != "chosen_start"):
        assert (row.run_id, row.value) == (
            1,
            pytest.approx(plain["judge"].reward(test_pairs[row.pair_id][row.subject])),
        )
    for row in logs["generation_scores"]:
        reply = replies[row.gen_id]
        assert row.value == pytest.approx(
            plain["judge"].reward(build_conversation(reply["pair_id"], reply["reply"]))
        )
    for row in logs["tone_predictions"]:
        weights = np.exp(compute_outputs(TONE_CLASSIFIER, row.gen_id))
        assert (row.subject == "informal", row.value) == (
            weights[1] > weights[0],
            pytest.approx(weights.max() / weights.sum()),
        )
    for row in (row for row in logs["text_features"] if row.gen_id is not None):
        assert row.features == pytest.approx(compute_outputs(TEXT_ENCODER, row.gen_id))


def test_cli_accuracy_from_logs_matches_direct_model_evaluation(spark, tables, out):
    shards_path = tables.path("shard_rows")
    metric_cols = ["implicit_accuracy", "full_accuracy", "first_accuracy"]
    assert (
        main(["write-logs", shards_path, tables.folder, f"{out}/logs", "--run-id", "1"])
        == 0
    )
    assert main(["evaluate", shards_path, f"{out}/logs", f"{out}/logged"]) == 0
    assert (
        main(
            [
                "evaluate-models",
                shards_path,
                tables.folder,
                f"{out}/direct",
                "--run-id",
                "1",
            ]
        )
        == 0
    )
    logged, direct = (
        spark.read.parquet(f"{out}/{name}/runs").select(metric_cols).first()
        for name in ("logged", "direct")
    )
    assert logged == pytest.approx(direct)
