"""Test the jobs that use a pretrained network against a pure-Python reference implementation."""

import math

import numpy as np
import pytest

from tests.helpers import make_df, records, shard_row, write_tables
from trajkit.models.ready_made import TEXT_ENCODER, Network
from trajkit.operators.conversations import without_repeated_prompt
from trajkit.operators.split import with_split
from trajkit.plans.naturalness import measure_mauve_from_texts
from trajkit.queries import exports, features, inputs
from trajkit.sources.tables import Tables


def reference_tokenize(pieces, text):
    offset = 0
    while offset < len(text):
        longest_match = max(
            (piece for piece in pieces if text.startswith(piece, offset)), key=len
        )
        yield pieces.index(longest_match)
        offset += len(longest_match) or 1


def test_tokenized_feed_matches_greedy_reference_tokenizer(spark, awkward_dir):
    pieces = (
        Tables(spark, awkward_dir)["networks"].filter("network_id = 1").first().pieces
    )

    def tokenize_turns(turns):
        texts = (f"{turn['role'] or ''}:\n{turn['content'] or ''}" for turn in turns)
        return [
            token for text in texts for token in [*reference_tokenize(pieces, text), 1]
        ]

    expected = []
    for pair in records(
        without_repeated_prompt(with_split(inputs.pairs(spark, awkward_dir)))
    ):
        for side in ("chosen", "rejected"):
            prompt = tokenize_turns(pair["prompt"])
            tokens = tokenize_turns(pair["prompt"] + pair[side])
            expected.append(
                (
                    pair["pair_id"],
                    side,
                    pair["split"],
                    tokens[:2048],
                    len(prompt[:2048]),
                    len(tokens[2048:]),
                )
            )
    assert sorted(
        exports.tokenized_feed_export(spark, awkward_dir).collect()
    ) == sorted(expected)
    assert any(num_truncated for *_, num_truncated in expected)


def test_embeddings_match_token_by_token_reference(spark, awkward_dir):
    encoder = Network.find(
        Tables(spark, awkward_dir)["networks"], "features", TEXT_ENCODER
    )
    texts = ["", "?", "a b c a b. " * 400]
    for text, vector in zip(texts, encoder.embed(texts)):
        state = np.zeros(3)
        for token in list(reference_tokenize(encoder.pieces, text))[:512]:
            state = encoder.decay * state + encoder.embedding[token]
        assert vector == pytest.approx(encoder.bias + encoder.head @ np.tanh(state))


def test_corrupt_network_is_treated_as_missing_without_fallback_to_older_version(spark):
    valid_row = dict(
        kind="chat",
        pieces=["", ""],
        decay=[0.5],
        embedding=[1.0, 2.0],
        head=[1.0, 1.0],
        bias=[0.0, 0.0],
    )
    overrides = [
        {},
        {"pieces": ["", None]},
        {"decay": [1.5]},
        {"head": [1.0]},
        {"bias": [0.0, math.nan]},
        {"bias": []},
    ]
    overrides.append({"head": [1.0], "bias": [0.0]})
    rows = [
        valid_row | {"network_id": 0, "model_path": str(override)}
        for override in overrides
    ]
    df = make_df(
        spark,
        "networks",
        rows
        + [
            row | override | {"network_id": 1} for row, override in zip(rows, overrides)
        ],
    )
    assert [
        Network.find(df, "chat", str(override)) is None for override in overrides
    ] == [False] + [True] * 6


def test_queries_return_no_rows_when_network_is_missing(spark, tmp_path):
    tables_dir = write_tables(tmp_path, shard_rows=[shard_row(0)])
    assert (
        exports.tokenized_feed_export(spark, tables_dir).isEmpty()
        and features.mauve_from_texts(spark, tables_dir).isEmpty()
    )


def test_mauve_from_texts_counts_every_text(spark, awkward_dir):
    counts_by_run = dict(
        inputs.texts(spark, awkward_dir).groupBy("run_id").count().collect()
    )
    scores = features.mauve_from_texts(spark, awkward_dir).collect()
    assert {row.run_id: sum(row.model_counts) for row in scores} == counts_by_run
    assert all(
        row.width == 5
        and 0 < row.mauve <= 1
        and sum(row.human_counts) == row.num_references
        for row in scores
    )


def test_mauve_is_one_for_run_identical_to_human_texts_with_custom_encoder(spark, out):
    def load_encoder():
        return lambda texts: np.array(
            [[len(text), text.count("a"), 1.0] for text in texts]
        )

    human_df = spark.range(40).selectExpr(
        "id AS pair_id", "repeat('a', id % 7) || repeat('b', id) AS reply"
    )
    same_df, other_df = (
        human_df.selectExpr("*", "pair_id AS gen_id", f"{run_id}L AS run_id")
        for run_id in (1, 2)
    )
    texts_df = same_df.union(other_df.withColumn("reply", other_df.reply.substr(1, 1)))
    scores = {
        row.run_id: (row.width, row.mauve)
        for row in measure_mauve_from_texts(
            texts_df, human_df, load_encoder, out
        ).collect()
    }
    assert scores[1] == (3, pytest.approx(1)) and scores[2][1] < 0.3
