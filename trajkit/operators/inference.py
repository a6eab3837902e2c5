"""Batch inference over pairs and replies with tokenisers, chat models and reward models.

The caller supplies a model loader. Each Python worker calls it once per model, then passes that model Arrow batches
of bounded size. IDs and sampling seeds are hashes of each row's key columns, so a retried task writes the same rows.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml.model_cache import ModelCache
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    col,
    current_timestamp,
    explode,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trajkit.functions.logprobs import SCORING_CONTEXT
from trajkit.operators.logs import RUN_PAIR_KEY
from trajkit.operators.relational import explode_columns, repartition_by_keys
from trajkit.sources.schemas import SIDES

MODEL_COLUMNS = ("model_name", "checkpoint_path")
DIVERSITY_SAMPLES = 8
DEFAULT_BATCH_SIZE = 256
# Replies are decoded token by token and most finish early, so larger batches keep utilisation high in later steps.
REPLY_BATCH_SIZE = 2048
SAMPLES_PER_CHUNK = 16


@dataclass(frozen=True)
class SamplingParams:
    temperature: float
    top_p: float
    max_new_tokens: int = 512
    max_prompt_tokens: int = 2048


# Samples for review use a slightly lower temperature and top_p than replies that are meant to be diverse.
SAMPLING_PARAMS = {
    "sample": SamplingParams(0.7, 0.9),
    "best_of_n": SamplingParams(0.8, 0.95),
    "diversity": SamplingParams(0.8, 0.95),
}


class Tokenizer(Protocol):
    def tokenize(self, conversations: pa.ListArray, limit: int | None) -> pa.ListArray:
        """Encode each list of ``(role, content)`` turns in the model's chat format, truncated to ``limit`` token IDs."""


class RewardModel(Tokenizer, Protocol):
    def rewards(self, sequences: pa.ListArray) -> np.ndarray:
        """Return one score per sequence of token IDs."""


class ChatModel(Tokenizer, Protocol):
    """Interface for chat models. Each job calls only the methods it needs."""

    pad_token_id: int

    def logprobs(self, sequences: pa.ListArray, starts: np.ndarray) -> pa.ListArray:
        """Return each token's log-probability given all preceding tokens, from its sequence's start index (>= 1)."""

    def reply(
        self, prompts: pa.ListArray, seeds: np.ndarray, sampling: SamplingParams
    ) -> tuple[pa.ListArray, pa.Array]:
        """Sample the next assistant turn of each conversation and return its token IDs and text."""

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        """Return one feature vector per text."""


ModelLoader = Callable[[str | None, str | None], ChatModel]


def apply_model(
    df: DataFrame,
    keep_cols: Sequence[str],
    load_model: Callable[..., Any],
    predict: Callable[[Any, pa.RecordBatch], dict],
    result_ddl: str,
    model_cols: Sequence[str] = (),
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Return ``keep_cols`` plus the columns produced by ``predict(model, batch)``, whose schema is ``result_ddl``.

    Each row's model is loaded by calling ``load_model`` with its ``model_cols`` values. Sort by those columns to
    avoid reloading a model.
    """
    schema = StructType(
        [*df.select(*keep_cols).schema, *StructType.fromDDL(result_ddl)]
    )
    job_id = uuid.uuid4()
    arrow_schema = to_arrow_schema(schema)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for remaining in batches:
            model_keys = (
                zip(*(remaining[column].to_pylist() for column in model_cols))
                if model_cols
                else [()] * len(remaining)
            )
            for model_key, group in groupby(model_keys):
                if (
                    model := ModelCache.get(
                        cache_key := uuid.uuid5(job_id, repr(model_key))
                    )
                ) is None:
                    ModelCache.add(cache_key, model := load_model(*model_key))
                group_size = len(list(group))
                model_rows, remaining = remaining[:group_size], remaining[group_size:]
                for batch in (
                    model_rows.slice(start, batch_size)
                    for start in range(0, group_size, batch_size)
                ):
                    columns = {column: batch[column] for column in keep_cols} | predict(
                        model, batch
                    )
                    yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(predict_batches, schema)


def _repartition_and_sort_by_model(
    df: DataFrame, keys: Sequence[str], model_cols: Sequence[str]
) -> DataFrame:
    """Repartition evenly by ``keys`` and sort within partitions so each task processes one model at a time."""
    return repartition_by_keys(df, *keys).sortWithinPartitions(*model_cols)


def make_row_id(*key_cols: Column | str) -> Column:
    """Hash a log row's key columns into a deterministic, non-negative ID."""
    return shiftrightunsigned(xxhash64(*key_cols), 1)


def drawn_replies(
    prompts: DataFrame,
    kind: str,
    num_samples: Column,
    load_model: ModelLoader,
    seed: int = 0,
    batch_size: int = REPLY_BATCH_SIZE,
) -> DataFrame:
    """Generate ``num_samples`` independent replies of one ``kind`` per row of run options and pair ``prompt``.

    Adds ``kind``, ``sample_no``, ``gen_id``, ``token_ids`` and ``reply``. Each prompt is shuffled once per chunk of
    samples. A chunk's samples reach the model together, so it only needs to process the prompt once.
    """
    chunk_start = explode(
        when(num_samples > 0, sequence(lit(0), num_samples - 1, lit(SAMPLES_PER_CHUNK)))
    )
    chunks = _repartition_and_sort_by_model(
        prompts.withColumn("_first", chunk_start),
        [*RUN_PAIR_KEY, "_first"],
        MODEL_COLUMNS,
    )
    requests = (
        chunks.withColumn("kind", lit(kind))
        .withColumn(
            "sample_no",
            explode(
                sequence(
                    "_first", least(col("_first") + SAMPLES_PER_CHUNK, num_samples) - 1
                )
            ),
        )
        .withColumn(
            "gen_id", make_row_id(*RUN_PAIR_KEY, "kind", "sample_no", lit(seed))
        )
        .drop("_first")
    )

    def generate_batch(model: ChatModel, batch: pa.RecordBatch) -> dict:
        token_ids, replies = model.reply(
            batch["prompt"], batch["gen_id"].to_numpy(), SAMPLING_PARAMS[kind]
        )
        return {"token_ids": token_ids, "reply": replies}

    result_ddl = "token_ids array<int>, reply string"
    return apply_model(
        requests,
        requests.columns,
        load_model,
        generate_batch,
        result_ddl,
        MODEL_COLUMNS,
        batch_size,
    )


def compute_side_logprobs(
    pairs: DataFrame, load_model: ModelLoader, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Compute double-precision ``eval_logprobs`` from rows with a run's options and a pair's full sides."""

    def score_batch(model: ChatModel, batch: pa.RecordBatch) -> dict:
        token_ids = {
            side: model.tokenize(batch[side], SCORING_CONTEXT) for side in SIDES
        }
        scores = {
            f"{side}_scores": model.logprobs(token_ids[side], np.ones(len(batch), int))
            for side in SIDES
        }
        return {
            "pad_token_id": [model.pad_token_id] * len(batch),
            **token_ids,
            **scores,
        }

    def zip_token_logprobs(side: str) -> Column:
        scores = F.slice(
            array_prepend(f"{side}_scores", lit(None).cast("double")), 1, size(side)
        )
        return (
            arrays_zip(side, scores)
            .cast("array<struct<token_id:int,logprob:double>>")
            .alias(f"{side}_tokens")
        )

    result_ddl = ", ".join(
        [
            "pad_token_id int",
            *(f"{side} array<int>, {side}_scores array<double>" for side in SIDES),
        ]
    )
    inputs = _repartition_and_sort_by_model(
        pairs.select(*MODEL_COLUMNS, *RUN_PAIR_KEY, *SIDES), RUN_PAIR_KEY, MODEL_COLUMNS
    )
    scored = apply_model(
        inputs,
        RUN_PAIR_KEY,
        load_model,
        score_batch,
        result_ddl,
        MODEL_COLUMNS,
        batch_size,
    )
    scored_at = current_timestamp().alias("scored_at")
    return scored.select(
        make_row_id(*RUN_PAIR_KEY).alias("log_id"),
        *RUN_PAIR_KEY,
        "pad_token_id",
        *map(zip_token_logprobs, SIDES),
        scored_at,
    )


def judged(
    df: DataFrame,
    keys: Sequence[str],
    load_judge: Callable[[str], RewardModel],
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Replace each row's ``conversation`` with the ``score`` assigned by its ``reward_model``."""

    def score_batch(judge: RewardModel, batch: pa.RecordBatch) -> dict:
        return {
            "score": judge.rewards(
                judge.tokenize(batch["conversation"], SCORING_CONTEXT)
            )
        }

    keep_cols = df.drop("conversation").columns
    model_cols = ["reward_model"]
    return apply_model(
        _repartition_and_sort_by_model(df, keys, model_cols),
        keep_cols,
        load_judge,
        score_batch,
        "score double",
        model_cols,
        batch_size,
    )


def score_conversations(
    pairs: DataFrame, subjects: Sequence[str], load_judge: Callable[[str], RewardModel]
) -> DataFrame:
    """Compute a ``<subject>_score`` for each conversation column, per ``reward_model`` and pair. Nulls stay null."""
    keys = ["reward_model", "pair_id"]
    inputs = pairs.select(
        *keys, explode_columns(subject=subjects, conversation=list(map(col, subjects)))
    ).dropna()
    scores = (
        F.max(when(col("subject") == name, col("score"))).alias(f"{name}_score")
        for name in subjects
    )
    return judged(inputs, keys, load_judge).groupBy(*keys).agg(*scores)


def embed_replies(
    replies: DataFrame, load_model: ModelLoader, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Compute ``text_features`` from rows with ``run_id``, ``gen_id``, ``pair_id`` and ``reply``.

    Vectors are only comparable within one embedding space, so all of them come from ``load_model(None, None)``.
    """

    def embed_batch(model: ChatModel, batch: pa.RecordBatch) -> dict:
        return {"features": list(model.embed(batch["reply"].to_pylist()))}

    keys = ["run_id", "gen_id", "pair_id"]
    inputs = repartition_by_keys(replies.select(*keys, "reply"), *keys)
    result_ddl = "features array<float>"
    features = apply_model(
        inputs,
        keys,
        lambda: load_model(None, None),
        embed_batch,
        result_ddl,
        batch_size=batch_size,
    )
    return features.withColumn("feature_id", make_row_id(*keys))
