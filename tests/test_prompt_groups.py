"""Test per-prompt aggregation of sampled replies. All replies are synthetic."""

import re

import pytest
from pyspark.sql.functions import length

from trajkit.operators import prompt_groups
from trajkit.operators.diversity import diversity_per_prompt

SCHEMA = "gen_id long, run_id long, pair_id long, reply string"
ROWS = [
    *(
        (gen_id, 1, 1, f"the cat sat on mat {gen_id % 3} the cat")
        for gen_id in range(8)
    ),
    *((gen_id, 1, None, "a reply to no known prompt") for gen_id in range(10, 18)),
    (20, 1, 2, "a b a"),
    (20, 1, 2, "a b a"),
    (21, 1, 2, "a c"),
    (22, 1, 3, None),
    (23, 1, 3, ""),
    (None, None, 4, "alone"),
]


def test_only_prompts_too_large_for_one_task_are_treated_as_skewed(spark, monkeypatch):
    monkeypatch.setattr(prompt_groups, "MAX_TOKENS_TOGETHER", 20)
    unskewed_df, skewed_df = prompt_groups.split_skewed_prompts(
        spark.createDataFrame(ROWS, SCHEMA), length("reply")
    )
    assert sorted(row.pair_id for row in unskewed_df.collect()) == [2, 2, 2, 3, 3, 4]
    assert sorted(row.gen_id for row in skewed_df.collect()) == [
        *range(8),
        *range(10, 18),
    ]


def test_unskewed_prompts_avoid_ngram_shuffle_and_match_skewed_path(spark, monkeypatch):
    texts_df = spark.createDataFrame(ROWS, SCHEMA)
    diversity_df = diversity_per_prompt(texts_df)
    rows = sorted(diversity_df.collect())
    final_plan = (
        diversity_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert not re.search(r"Exchange hashpartitioning\([^)]*ngram", final_plan)
    assert [row[:4] for row in rows] == [(1, 1, 8, 3), (1, 2, 3, 2), (1, 3, 2, 1)]

    monkeypatch.setattr(prompt_groups, "MAX_TOKENS_TOGETHER", 0)
    assert [tuple(row) for row in sorted(diversity_per_prompt(texts_df).collect())] == [
        pytest.approx(row) for row in rows
    ]


def test_unskewed_prompts_reuse_exchange_to_count_replies(spark):
    diversity_df = diversity_per_prompt(
        spark.createDataFrame([*ROWS, (24, 1, 5, None)], SCHEMA)
    )
    assert [row[:4] for row in sorted(diversity_df.collect())] == [
        (1, 1, 8, 3),
        (1, 2, 3, 2),
        (1, 3, 2, 1),
        (1, 5, 1, 0),
    ]
    final_plan = (
        diversity_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert not re.search(r"Exchange hashpartitioning\([^)]*reply", final_plan)
    assert "ReusedExchange" in final_plan
