"""Test the loader's validation results against Python's JSON parser. All conversations are synthetic."""

import json
import random
from math import inf, nan

import pytest

from tests.awkward import MALFORMED_TURN_LISTS
from tests.helpers import make_df, records, shard_row
from trajkit.operators.validation import (
    InvalidRowError,
    validate_rows,
    parse_pairs_above_threshold,
    select_invalid_rows,
    parse_valid_pairs,
)
from trajkit.plans.dataset import quarantine_invalid_rows

EDGE_CASE_TURN_LISTS = [
    '[{"role": "user", "content": 5, "content": "the last one counts"}]',
    '[{"role": "user", "content": "the last one counts", "content": 5}]',
    '[{"role": "user", "content": "x", "extra": {"a": 1, "a": [NaN]}}]',
    '[{"r\\u006fle": null, "content": "\\ud83d\\ude00 \\u0000"}]',
    '[{"role": "true", "content": "5"}, {"role": "", "content": "{}"}]',
    '[{"role": "user", "content": NaN}]',
    '[{"role": "user", "content": -Infinity}]',
    '[{"role": "user", "content": 1e999}]',
    '[{"role": "user", "content": "x"},]',
    '[{"role": "user", "content": "x", "votes": 01}]',
    '[{"role": "user", "content": "raw\nnewline"}]',
    '[],[{"role": "0"}]]',
    "\ufeff[]",
    "\t[ ]\r\n",
]


def verdict(text):
    """Return the turns parsed from a JSON string, or the rejection reason if it is invalid."""
    if text is None:
        return "null_value"
    try:
        value = json.loads(text)
    except ValueError:
        return "bad_json"
    if not isinstance(value, list):
        return "not_array"
    fields = ("role", "content")
    all_objects = all(isinstance(turn, dict) for turn in value)
    if all_objects and all(
        isinstance(turn.get(key, 0), str | None) for turn in value for key in fields
    ):
        return [{key: turn[key] for key in fields} for turn in value]
    return "bad_turn"


def make_corrupted_conversations(count):
    """Yield copies of a JSON conversation with a few characters randomly deleted, replaced or inserted."""
    rng = random.Random(0)
    for _ in range(count):
        text = '[{"role": "a", "content": "1", "n": [2, {"x": null}]}, {"content": null, "role": "b"}]'
        for _ in range(rng.randrange(1, 3)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *'[]{}",:\\ 1a'])
                + text[offset + rng.randrange(4) :]
            )
        yield text


def test_rejection_reasons_and_parsed_turns_match_strict_parser(spark):
    texts = [
        *MALFORMED_TURN_LISTS,
        *EDGE_CASE_TURN_LISTS,
        *make_corrupted_conversations(5000),
    ]
    df = make_df(
        spark, "shard_rows", [shard_row(i, chosen=text) for i, text in enumerate(texts)]
    )
    actual = {row["pair_id"]: row["chosen"] for row in records(parse_valid_pairs(df))}
    actual |= {
        row["pair_id"]: row["reason"]
        for row in records(select_invalid_rows(validate_rows(df)))
    }
    assert [
        (text, actual[i]) for i, text in enumerate(texts) if actual[i] != verdict(text)
    ] == []


def test_threshold_is_exclusive_and_filters_out_nan(spark):
    deltas = [1.0, 1.5, -1.0, nan, inf, None]
    df = make_df(
        spark,
        "shard_rows",
        [shard_row(i, score_delta=delta) for i, delta in enumerate(deltas)],
    )
    assert sorted(
        row.score_delta
        for row in parse_pairs_above_threshold(df, threshold=1.0).collect()
    ) == [1.5, inf]


def test_quarantine_keeps_raw_values_and_reports_first_invalid_column(spark, out):
    df = make_df(
        spark,
        "shard_rows",
        [shard_row(0), shard_row(1, chosen="{}", rejected="", score_delta=None)],
    )
    (row,) = quarantine_invalid_rows(df, out).collect()
    assert (row.pair_id, row.bad_column, row.reason, row.chosen, row.rejected) == (
        1,
        "chosen",
        "not_array",
        "{}",
        "",
    )


def test_strict_mode_error_reports_file_and_row_number(spark, out):
    df = make_df(
        spark,
        "shard_rows",
        [shard_row(0), shard_row(9, prompt=None), shard_row(7, rejected="[")],
    )
    with pytest.raises(
        InvalidRowError,
        match=r"Row 7 of v0/forum_shard_00000\.parquet .* bad_json in rejected",
    ):
        quarantine_invalid_rows(df, out, strict=True)
