"""Track each pair's latest scores in keyed streaming state, so cost scales with batch size rather than history.

Spark's built-in aggregations emit a key's new value but not its previous one, which is needed to retract the old
verdict when a score is corrected.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, unix_micros, zeroifnull
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trajkit.operators.logs import RUN_PAIR_KEY
from trajkit.sources.schemas import SIDES

COUNT_COLUMNS = ("num_eval", "waiting", "correct")


class _ScoreEntry(NamedTuple):
    """The score for one side of a pair, ordered by ``scored_at`` and then ``score_id``.

    ``is_scored`` tracks nulls explicitly because pandas would convert a null score to NaN.
    """

    scored_at: int
    score_id: int
    is_scored: bool
    score: float


_EMPTY_SCORE_ENTRY = _ScoreEntry(-(2**63), 0, False, 0.0)
_STATE_SCHEMA = ", ".join(
    f"{side}_at bigint, {side}_id bigint, {side}_is_scored boolean, {side} double"
    for side in SIDES
)


def _keep_latest_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the latest score per run, pair and side in each Arrow batch to reduce hot-key skew before the shuffle."""
    key_columns = [*RUN_PAIR_KEY, "side"]
    for batch in batches:
        sorted_batch = batch.sort_by(
            [(name, "descending") for name in (*key_columns, "scored_at", "score_id")]
        )
        is_new_key = np.logical_or.reduce(
            [np.diff(sorted_batch[name].to_numpy()) != 0 for name in key_columns]
        )
        yield sorted_batch.filter(np.append(True, is_new_key))


def _counts(chosen: _ScoreEntry, rejected: _ScoreEntry) -> np.ndarray:
    both_scored = chosen.is_scored and rejected.is_scored
    return np.array(
        [both_scored, not both_scored, both_scored and chosen.score > rejected.score],
        np.int64,
    )


def _update_pair_state(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    latest_scores = (
        [_ScoreEntry(*state.get[:4]), _ScoreEntry(*state.get[4:])]
        if state.exists
        else [_EMPTY_SCORE_ENTRY, _EMPTY_SCORE_ENTRY]
    )
    previous_counts = _counts(*latest_scores) * state.exists
    for frame in frames:
        for side, *entry in zip(
            *(frame[name].tolist() for name in ("side", *_ScoreEntry._fields))
        ):
            latest_scores[side] = max(latest_scores[side], _ScoreEntry(*entry))
    state.update((*latest_scores[0], *latest_scores[1]))
    if (delta := _counts(*latest_scores) - previous_counts).any():
        yield pd.DataFrame(
            np.array([[key[0], *delta]]), columns=["run_id", *COUNT_COLUMNS]
        )


def compute_count_deltas(pair_scores: DataFrame) -> DataFrame:
    """Given a stream of scores, return each updated pair's deltas to the ``COUNT_COLUMNS`` of its ``run_id``."""
    entries_df = pair_scores.where(col("subject").isin(*SIDES)).select(
        *RUN_PAIR_KEY,
        (col("subject") == SIDES[1]).cast("int").alias("side"),
        unix_micros("scored_at").alias("scored_at"),
        "score_id",
        isnotnull("score").alias("is_scored"),
        zeroifnull("score").alias("score"),
    )
    output_schema = ", ".join(f"{name} bigint" for name in ("run_id", *COUNT_COLUMNS))
    grouped_by_pair = entries_df.mapInArrow(
        _keep_latest_scores, entries_df.schema
    ).groupBy(*RUN_PAIR_KEY)
    return grouped_by_pair.applyInPandasWithState(
        _update_pair_state,
        output_schema,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
