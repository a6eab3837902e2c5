"""Test that batched network operations match reference implementations without redundant work, using synthetic turns."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import chat
from tests.test_finetuning import make_feed_batch, make_network
from tests.test_ready_made import reference_tokenize
from trajkit.models import ready_made, recurrence
from trajkit.models.nucleus import sample_top_p
from trajkit.models.tuning import PreferenceLoss, SupervisedLoss
from trajkit.models.vocabulary import VocabularyTrie
from trajkit.operators.inference import SAMPLING_PARAMS, drawn_replies
from trajkit.sources.schemas import SIDES

LETTERS = "ab \0é€😀"


@pytest.fixture
def rows_through(monkeypatch):
    """Return a helper that spies on a NumPy function and records the row count of each 2-D input in a list."""

    def spy_on(name):
        original, row_counts = getattr(np, name), []

        def wrapper(values, *args, **kwargs):
            if np.ndim(values) == 2:
                row_counts.append(len(values))
            return original(values, *args, **kwargs)

        monkeypatch.setattr(np, name, wrapper)
        return row_counts

    return spy_on


@given(
    st.lists(st.text(LETTERS, max_size=3), max_size=30),
    st.lists(st.text(LETTERS, max_size=30), max_size=5),
)
@settings(deadline=None, database=None)
def test_batch_tokenization_matches_left_to_right_reference(pieces, texts):
    pieces, batch = ["", "", *pieces], pa.array(texts, pa.string())
    expected = [[*reference_tokenize(pieces, text), 1] for text in texts]
    assert VocabularyTrie(pieces).turns(batch).to_pylist() == expected
    assert [ids[:3] for ids in VocabularyTrie(pieces).turns(batch, 3).to_pylist()] == [
        ids[:3] for ids in expected
    ]


def test_supervised_step_computes_one_softmax_per_token(rows_through):
    softmax_counts = rows_through("exp")
    assert SupervisedLoss().sums(
        make_network(0), make_feed_batch(20), learn=True
    ).units == sum(softmax_counts)


def test_step_is_independent_of_chunk_and_block_size(monkeypatch):
    expected = SupervisedLoss().sums(make_network(0), make_feed_batch(20), learn=True)
    monkeypatch.setattr(recurrence, "TOKENS_PER_LOT", 10)
    monkeypatch.setattr(ready_made, "ROWS_PER_BLOCK", 3)
    assert np.hstack(
        SupervisedLoss().sums(make_network(0), make_feed_batch(20), learn=True)
    ) == pytest.approx(np.hstack(expected))


@pytest.mark.parametrize("width", [2, 16, 503])
@pytest.mark.parametrize("top_p", [0.01, 0.95, 1.0])
def test_top_p_sampling_matches_full_sort_including_ties_and_boundaries(width, top_p):
    rng = np.random.default_rng(width)
    weights = np.exp(2 * rng.normal(size=(900, width)))
    uniforms = rng.random(900)
    expected = []
    weights[:300] = np.ceil(weights[:300])
    weights[:150] += 1e-10 * rng.random((150, width))
    for row, row_weights in enumerate(weights):
        order = np.argsort(-row_weights)
        cumulative = row_weights[order].cumsum()
        cumulative = cumulative[
            : np.searchsorted(cumulative, top_p * cumulative[-1]) + 1
        ]
        if row >= 600 and len(cumulative) > 1:
            uniforms[row] = cumulative[0] / cumulative[-1] + (-1) ** row * 1e-11
        expected.append(
            order[np.searchsorted(cumulative, uniforms[row] * cumulative[-1], "right")]
        )
    assert sample_top_p(weights, uniforms, top_p).tolist() == expected


def test_sampling_rarely_sorts_the_vocabulary(rows_through):
    sort_counts = rows_through("argsort")
    tokens, _ = make_network(0).reply(
        pa.array([chat("a good answer")] * 500),
        np.arange(500),
        SAMPLING_PARAMS["diversity"],
    )
    assert sum(sort_counts) < len(tokens.values) / 100


def test_each_sample_is_generated_once_regardless_of_chunk_count(spark):
    counts = [None, 0, 1, 16, 17, 40]
    model = make_network(0)
    schema = "run_id long, pair_id long, model_name string, checkpoint_path string, wanted int, prompt "
    rows = [
        (1, pair_id, "m", "", count, [("user", "a")])
        for pair_id, count in enumerate(counts)
    ]
    prompts = spark.createDataFrame(
        rows, schema + "array<struct<role: string, content: string>>"
    )
    actual = drawn_replies(
        prompts, "sample", prompts.wanted, lambda *args: model
    ).select("pair_id", "sample_no")
    assert sorted(actual.collect()) == [
        (pair_id, n) for pair_id, count in enumerate(counts) for n in range(count or 0)
    ]


def reference_outputs(model, tokens):
    states = [0 * model.decay]
    for token in tokens:
        states.append(model.decay * states[-1] + model.embedding[token])
    return np.tanh(states) @ model.head.T + model.bias


def test_reward_model_reduces_each_text_once_and_scores_duplicates_identically(
    monkeypatch,
):
    model = make_network(0)
    rng = np.random.default_rng(0)
    call_sizes = []
    einsum = np.einsum
    monkeypatch.setattr(
        np,
        "einsum",
        lambda *args, **kwargs: call_sizes.append(len(args[1]))
        or einsum(*args, **kwargs),
    )
    texts = [rng.integers(0, 7, length).tolist() for length in (40, 0, 4096, 1, 41)]
    scores = model.rewards(pa.array(texts)).tolist()
    assert call_sizes == list(map(len, texts))
    assert scores == pytest.approx(
        [reference_outputs(model, tokens)[-1, 0] for tokens in texts]
    )
    assert model.rewards(pa.array([texts[4], texts[0], texts[4]])).tolist() == [
        scores[4],
        scores[0],
        scores[4],
    ]


def test_preference_step_computes_one_softmax_per_token_per_model(rows_through):
    batch = make_feed_batch(20)
    softmax_counts = rows_through("exp")
    PreferenceLoss(make_network(1), "sigmoid", 0.1).sums(
        make_network(0), batch, learn=True
    )
    sides = [pair[side] for pair in batch.to_pylist() for side in SIDES]
    assert sum(softmax_counts) == 2 * sum(
        len(side["token_ids"]) - max(side["prompt_tokens"], 1) for side in sides
    )


@pytest.mark.parametrize("scale", [1, 1000])
def test_logprobs_use_small_blocks_and_are_stable_for_large_logits(rows_through, scale):
    model = replace(make_network(0), head=scale * make_network(0).head)
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, 7, length).tolist() for length in (4096, 0, 1, 30, 5)]
    starts = np.array([1, 1, 1, 9, 9])
    softmax_counts = rows_through("exp")
    logprobs = model.logprobs(pa.array(texts), starts).to_pylist()
    assert max(softmax_counts) <= 128
    for tokens, start, actual in zip(texts, starts, logprobs):
        logits = reference_outputs(model, tokens)[:-1]
        expected = logits[range(len(tokens)), tokens] - np.logaddexp.reduce(
            logits, axis=1
        )
        assert actual == pytest.approx(expected[start:], abs=1e-9)
