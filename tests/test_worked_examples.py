"""Test the catalog queries on small synthetic inputs against hand-computed results."""

import json
from math import inf, nan

import pytest

from tests.helpers import timestamp_at, chat, shard_row, write_tables
from trajkit.queries.catalog import all_queries


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        rows = all_queries()[name](spark, write_tables(tmp_path, **tables)).collect()
        return sorted(
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    return run_query


def judged(*scores):
    """Build chronological score log rows for run 1 from ``(pair_id, subject, score)`` tuples."""
    return [
        dict(
            score_id=n,
            run_id=1,
            pair_id=pair_id,
            subject=subject,
            score=score,
            scored_at=timestamp_at(n),
        )
        for n, (pair_id, subject, score) in enumerate(scores)
    ]


def likelihoods(*entries):
    """Build log-probability rows from ``(run_id, pair_id, chosen, rejected)``, with one scored token per side."""
    return [
        dict(
            log_id=n,
            run_id=run_id,
            pair_id=pair_id,
            pad_token_id=0,
            scored_at=timestamp_at(n),
        )
        | {
            "chosen_tokens": [(5, None), (5, chosen)],
            "rejected_tokens": [(5, None), (5, rejected)],
        }
        for n, (run_id, pair_id, chosen, rejected) in enumerate(entries)
    ]


def generated(kind, *replies):
    """Build the generation and score tables for run 1 from ``(pair_id, reply, score)`` tuples."""
    rows = [
        dict(
            gen_id=n,
            run_id=1,
            pair_id=pair_id,
            kind=kind,
            sample_no=n,
            reply=reply,
            score=score,
        )
        for n, (pair_id, reply, score) in enumerate(replies)
    ]
    return {"generations": rows, "generation_scores": rows}


def make_training_tables(*entries):
    """Build a hinge-loss config and its log from ``(step, phase, chosen log-ratio)``; the rejected log-ratio is -1."""
    log_rows = [
        dict(
            entry_id=n,
            config_id=1,
            step=step,
            phase=phase,
            chosen_tokens=[(log_ratio - 9, -9)],
            rejected_tokens=[(-2, -1)],
        )
        for n, (step, phase, log_ratio) in enumerate(entries)
    ]
    config = dict(config_id=1, beta=0.5, loss_type="hinge", logging_steps=10)
    return {"train_configs": [config], "trainer_logprobs": log_rows + log_rows[:1]}


def make_report_tables(*reports):
    """Build chronological report rows from ``(path, body)`` tuples."""
    return [
        dict(
            report_id=n,
            report_path=path,
            body=json.dumps(body),
            written_at=timestamp_at(n),
        )
        for n, (path, body) in enumerate(reports)
    ]


def test_prefix_audit(run):
    first = shard_row(
        0, prompt=chat("q"), chosen=chat("q", "a"), rejected=chat("q"), score_delta=-1.0
    )
    second = shard_row(
        1, prompt=chat("q", "r"), chosen=chat("Q", "r", "s"), rejected=chat("q")
    )
    relations = [
        ("chosen", "differs"),
        ("chosen", "extends"),
        ("rejected", "equal"),
        ("rejected", "shorter"),
    ]
    actual = run("prefix_audit", shard_rows=[first, second, shard_row(2, prompt="[")])
    assert actual == [("v0", "forum", *relation, 1, 0.5) for relation in relations]


def test_context_budget(run):
    pair = shard_row(
        0,
        prompt=chat("x" * 4099),
        chosen=chat("x" * 4099, "y" * 5901),
        rejected=chat("x" * 4100),
    )
    assert run("context_budget", shard_rows=[pair]) == [
        ("test", "forum", 1024, 1, 1, 0, 0, 1476 + 1),
        ("test", "forum", 2048, 1, 1, 0, 0, 452),
        ("test", "forum", 4096, 1, 1, 1, 1, 0),
        ("test", "forum", 8192, 1, 1, 1, 1, 0),
    ]


def test_threshold_sweep(run):
    rows = [
        shard_row(n, score_delta=delta)
        for n, delta in enumerate([nan, 1.0, 10.5, inf, None])
    ]
    retained_counts = {0: 3, 1: 2, 2: 2, 5: 2, 10: 2, 25: 1, 50: 1, 100: 1}
    assert run("threshold_sweep", shard_rows=rows) == [
        ("forum", threshold, 4, n, 4 - n, n / 4)
        for threshold, n in retained_counts.items()
    ]


def test_length_bias_audit(run):
    replies = ["a", "abc", "abcde", "😀" * 11]
    rows = [
        shard_row(n, chosen=chat("q", reply), rejected=chat("other", "abc"))
        for n, reply in enumerate(replies)
    ]
    assert run("length_bias_audit", shard_rows=rows) == [
        ("v0", "forum", 4, 2, 1, (-2 + 0 + 2 + 8) / 4, 2)
    ]


def test_dataset_version_profile(run):
    score_deltas = [("v0", 1.0), ("v0", 2.0), ("v0", 6.0), ("v1", 7.0), ("v1", inf)]
    rows = [
        shard_row(n, folder=folder, score_delta=delta)
        for n, (folder, delta) in enumerate(score_deltas)
    ]
    assert [
        row[:3] + row[4:]
        for row in run("dataset_version_profile", shard_rows=rows)
        if "score_delta" in row
    ] == [
        ("all", "*", "*", 4, 1, 2, 6, 7, 7, 4),
        ("folder", "v0", "*", 3, 1, 1, 2, 6, 6, 3),
        ("folder", "v1", "*", 1, 7, 7, 7, 7, 7, 7),
        ("source", "v0", "forum", 3, 1, 1, 2, 6, 6, 3),
        ("source", "v1", "forum", 1, 7, 7, 7, 7, 7, 7),
    ]


def test_accuracy_by_slice(run):
    rows = [
        shard_row(0, score_delta=2.0),
        shard_row(1, score_delta=10.5, chosen=chat("q", "a", "b")),
        shard_row(2),
    ]
    scores = judged(
        *((pair_id, "chosen", 1.0) for pair_id in range(3)),
        (0, "rejected", 0.0),
        (1, "rejected", 1.0),
    )
    assert run("accuracy_by_slice", shard_rows=rows, pair_scores=scores) == [
        (1, "depth", "multi", 1, 0, 0),
        (1, "depth", "single", 1, 1, 1),
        (1, "margin", "high", 1, 0, 0),
        (1, "margin", "low", 1, 1, 1),
        (1, "source", "forum", 2, 1, 0.5),
    ]


def test_scorer_agreement(run):
    scores = [
        (0, "chosen", 9.0),
        (0, "chosen", 1.0),
        (0, "rejected", 2.0),
        (1, "chosen", nan),
        (1, "rejected", 0.0),
    ]
    scores += [(1, "chosen_first", 3.0), (1, "rejected_first", 3.0)]
    actual = run(
        "scorer_agreement",
        pair_scores=judged(*scores),
        eval_logprobs=likelihoods((1, 0, -1.0, -2.0)),
    )
    assert actual == [
        (1, "chosen", "rejected", "none", 1, 0.5),
        (1, "none", "none", "tie", 1, 0.5),
    ]


def test_paired_run_gain(run):
    backbone = dict(model_name="m", profile="p", best_of_n=0)
    runs = [
        dict(backbone, run_id=n, baseline=True, started_at=timestamp_at(-n))
        for n in (1, 2)
    ]
    runs += [
        dict(
            backbone,
            run_id=n,
            baseline=False,
            checkpoint_path="c",
            started_at=timestamp_at(0),
        )
        for n in (3, 4)
    ]
    baseline = {0: -3.0, 1: -2.0, 2: -1.0, 3: -1.0}
    tuned = {0: -1.0, 1: -1.0, 2: -3.0, 3: -1.0, 4: -1.0}
    entries = [
        (run_id, pair_id, chosen, -2.0)
        for run_id, logprobs in [(1, baseline), (3, tuned)]
        for pair_id, chosen in logprobs.items()
    ]
    actual = run("paired_run_gain", eval_runs=runs, eval_logprobs=likelihoods(*entries))
    assert actual == [(3, 1, 4, 2, 1, 0.25), (4, 1, 0, 0, 0, None)]


def test_best_of_n_curve(run):
    candidates = [(0, "x", score) for score in (1.0, nan, 3.0, 2.0, 7.0, 9.0)] + [
        (1, "x", 5.0),
        (1, "x", 4.0),
    ]
    actual = run("best_of_n_curve", **generated("best_of_n", *candidates))
    assert actual == [(1, 1, 2, 3, 0), (1, 2, 2, 4, 1.5), (1, 4, 1, 7, 6)]


def test_reward_length_bias(run):
    logs = generated(
        "best_of_n",
        (0, None, 1.0),
        (0, "ab", 3.0),
        (1, "abcd", 2.0),
        (1, "unscored", None),
    )
    assert run("reward_length_bias", **logs) == [(1, 3, 2, 3, 0.5)]


def test_sample_rescore(run):
    weights = [{"word": "good", "weight": 7.0}, {"word": "fine", "weight": 6.0}]
    logs = generated("sample", (0, "fine fine", None), (9, "to no pair", None))
    # The scorer input includes 'user: question 0' and 'assistant:', so it has six words (seven with the human reply).
    assert run(
        "sample_rescore", shard_rows=[shard_row(0)], scorer_weights=weights, **logs
    ) == [(0, 1, 0, 2, 1, 1)]


def test_memorized_spans(run):
    rows = [shard_row(n, chosen=chat("q", "a b c d e f g h i j")) for n in range(2)]
    logs = generated(
        "diversity",
        (0, "x a b c d e f g h i  y c d e f g h i j", None),
        (0, "a b c d e f g H", None),
    )
    actual = run("memorized_spans", shard_rows=rows, **logs)
    assert actual == [
        (0, 2, 1, 9, "a b c d e f g h i"),
        (0, 12, 1, 8, "c d e f g h i j"),
    ]


def test_overlap_by_corpus_size(run):
    replies = [f"{n} b c d e f g h" for n in range(100)]
    rows = [shard_row(n, chosen=chat("q", reply)) for n, reply in enumerate(replies)]
    actual = run(
        "overlap_by_corpus_size",
        shard_rows=rows,
        **generated("diversity", *((0, r, None) for r in replies)),
    )
    indexed_counts = {0: 95, 50: 50, 500: 95, 5000: 95, 50_000: 95}
    assert actual == [
        (1, size, num_docs, 100, num_docs, num_docs / 100)
        for size, num_docs in indexed_counts.items()
    ]


def test_loss_curves(run):
    actual = run(
        "loss_curves",
        **make_training_tables(
            (1, "train", 3), (10, "train", -1), (11, "train", 0), (5, "eval", 8)
        ),
    )
    assert actual == [
        (1, 10, 2, 0.5, 0.5, -0.5, 1, 0.5),
        (1, 20, 1, 0.5, 0, -0.5, 0.5, 1),
    ]


def test_checkpoint_eval_loss(run):
    actual = run(
        "checkpoint_eval_loss",
        **make_training_tables(
            (5, "eval", -2), (9, "eval", 0), (70, "eval", 0), (6, "train", 8)
        ),
    )
    assert actual == [
        (1, 5, 1, 1.5, 0, None, False),
        (1, 9, 1, 0.5, 1, -1, True),
        (1, 70, 1, 0.5, 1, 0, False),
    ]


def test_checkpoint_trend(run):
    checkpoints = [
        ("r/checkpoint-10", {"a": 9}),
        ("r/checkpoint-010", {"a": 3}),
        ("r/checkpoint-2", {"a": 1, "b": 5}),
    ]
    checkpoints += [("r/checkpoint-30", {"b": 4}), ("r/final", {"a": 7})]
    reports = make_report_tables(
        *(
            (path, {"eval_mode": "dpo", "checkpoint": path, **metrics})
            for path, metrics in checkpoints
        )
    )
    assert run("checkpoint_trend", eval_reports=reports) == [
        ("r", 2, "a", 1, None, None),
        ("r", 2, "b", 5, None, None),
        ("r", 10, "a", 3, 2, 2),
        ("r", 30, "b", 4, 2, -1),
    ]


def test_backbone_scan(run):
    baseline = {"eval_mode": "baseline", "model_name": "m", "profile": "p"}
    reports = make_report_tables(
        ("a", baseline | {"implicit_reward_accuracy": 0.5}),
        ("b", baseline | {"extra_metrics": {"mauve": {"mauve": 0.75}}}),
        ("c", baseline),
        ("c", baseline | {"eval_mode": "dpo"}),
    )
    assert run("backbone_scan", eval_reports=reports) == [
        ("m", "p", 2, 1, None, None, None, None, 0.75, None, None)
    ]
