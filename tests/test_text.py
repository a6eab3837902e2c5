import math
import sys

import pytest

from trajkit.functions.text import bleu_tokens, words
from trajkit.operators.bleu import self_bleu


def apply(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn("text")).collect()]


def test_words_matches_python_split_for_all_unicode_characters(spark):
    all_chars = "x".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    assert apply(spark, words, [all_chars, " \n", None]) == [all_chars.split(), [], []]


def test_bleu_tokens(spark):
    cases = {
        "Hello, world!": "Hello , world !",
        "It's 3.5 or 1,000.": "It's 3.5 or 1,000 .",
        "pages 2-3 are well-known": "pages 2 - 3 are well-known",
        "hy-\nphen <skipped>&amp;lt;b&gt; &amp;quot;": "hyphen < b > & quot ;",
        "trailing-\n ": "trailing-",
        "a...b": "a . . . b",
    }
    assert [" ".join(tokens) for tokens in apply(spark, bleu_tokens, cases)] == list(
        cases.values()
    )


def test_self_bleu_matches_hand_computed_scores(spark):
    groups = [
        {"a b c d e": 100, "a  b c d e": 100},
        {"a b c": 0, "x y z": 0, "": 0},
        {"a": 100 * math.exp(1 - 3), "a b c": 100 * (1 / 3 * 1 / 4 * 1 / 4) ** (1 / 3)},
        {
            "a a a": 100 * (2 / 3 * 1 / 2 * 1 / 2) ** (1 / 3),
            "a a": 100,
            "a": 100 * math.exp(1 - 2),
        },
        {"alone": None},
    ]
    rows = [
        (pair_id, reply, bleu)
        for pair_id, group in enumerate(groups)
        for reply, bleu in group.items()
    ]
    texts_df = spark.createDataFrame(
        [
            (gen_id, 1, pair_id, reply)
            for gen_id, (pair_id, reply, _) in enumerate(rows)
        ],
        "gen_id bigint, run_id bigint, pair_id bigint, reply string",
    )
    expected = {
        gen_id: bleu for gen_id, (_, _, bleu) in enumerate(rows) if bleu is not None
    }
    assert {
        row.gen_id: row.bleu for row in self_bleu(texts_df).collect()
    } == pytest.approx(expected)
