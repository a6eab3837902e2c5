"""Export the preference feed as token ids truncated to the context length, and its reference log-probabilities.

The token ids let a trainer skip tokenisation. The log-probabilities, precomputed under the frozen model, remove the
need to keep a reference model in memory.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, concat, greatest, least, lit, size, struct

from trajkit.operators.conversations import without_repeated_prompt
from trajkit.operators.inference import ChatModel, Tokenizer, apply_model
from trajkit.sources.files import HadoopFileSystem
from trajkit.sources.schemas import SIDES, TURN_LIST_COLUMNS

CONTEXT_LENGTH = 2048

_SEQUENCE_SCHEMA = "struct<token_ids: array<int>, prompt_tokens: int, tokens_cut: int>"
_LOGPROB_SUMS_SCHEMA = (
    "struct<tokens_scored: int, ref_logprob: double, shared_logprob: double>"
)


def _token_sequence(side: str, context: int) -> Column:
    return struct(
        F.slice(concat("prompt", side), 1, context).alias("token_ids"),
        least(size("prompt"), lit(context)).alias("prompt_tokens"),
        greatest(size("prompt") + size(side) - context, lit(0)).alias("tokens_cut"),
    ).alias(side)


def tokenize_pairs(
    split_pairs: DataFrame,
    load_tokenizer: Callable[[], Tokenizer],
    context: int,
    keys: Sequence[str] = ("pair_id",),
) -> DataFrame:
    """Return each pair's ``keys``, ``split`` and, per side, the token ids of the prompt followed by that side."""

    def tokenize(tokenizer: Tokenizer, batch: pa.RecordBatch) -> dict:
        return {
            name: tokenizer.tokenize(batch[name], None) for name in TURN_LIST_COLUMNS
        }

    turns = without_repeated_prompt(split_pairs).select(
        *keys, "split", *TURN_LIST_COLUMNS
    )
    output_schema = ", ".join(f"{name} array<int>" for name in TURN_LIST_COLUMNS)
    tokens = apply_model(
        turns, [*keys, "split"], load_tokenizer, tokenize, output_schema
    )
    return tokens.select(
        *keys, *(_token_sequence(side, context) for side in SIDES), "split"
    )


def _write(records: DataFrame, folder: str) -> None:
    records.write.parquet(
        HadoopFileSystem(records.sparkSession).vacate(folder), partitionBy="split"
    )


def _read_feed(spark: SparkSession, folder: str, side: str) -> DataFrame:
    return spark.read.schema(
        f"pair_id bigint, chosen {side}, rejected {side}, split string"
    ).parquet(folder)


def write_tokenized_feed(
    split_pairs: DataFrame,
    folder: str,
    load_tokenizer: Callable[[], Tokenizer],
    context: int = CONTEXT_LENGTH,
) -> None:
    """Write one record per pair, partitioned by split, overwriting any existing feed.

    ``load_tokenizer`` runs once per Python worker. Each side's sequence is the prompt tokens followed by its own; the
    prompt is tokenised once for both sides. A pair is kept even if truncation removes all of a side's tokens.
    """
    _write(tokenize_pairs(split_pairs, load_tokenizer, context), folder)


def read_tokenized_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _read_feed(spark, folder, _SEQUENCE_SCHEMA)


def _logprob_sums(side: str) -> Column:
    def sum_logprobs(logprobs: Column | str) -> Column:
        return aggregate(logprobs, lit(0.0), lambda acc, logprob: acc + logprob)

    shared_logprobs = F.slice(side, 1, least(*map(size, SIDES)))
    return (
        struct(size(side), sum_logprobs(side), sum_logprobs(shared_logprobs))
        .cast(_LOGPROB_SUMS_SCHEMA)
        .alias(side)
    )


def write_reference_logprobs(
    split_pairs: DataFrame,
    folder: str,
    load_model: Callable[[], ChatModel],
    context: int = CONTEXT_LENGTH,
) -> None:
    """Write the summed log-probabilities of each sequence in the tokenised feed's layout, without a shuffle.

    Only tokens after the prompt are scored, and never the first token of a sequence. ``ref_logprob`` sums over all
    ``tokens_scored``. ``shared_logprob``, needed for length damping, sums over only as many tokens as the pair's
    shorter side has.
    """

    def score(model: ChatModel, batch: pa.RecordBatch) -> dict:
        start_offsets = np.maximum(batch["chosen"].field("prompt_tokens").to_numpy(), 1)
        return {
            side: model.logprobs(batch[side].field("token_ids"), start_offsets)
            for side in SIDES
        }

    output_schema = ", ".join(f"{side} array<double>" for side in SIDES)
    scored = apply_model(
        tokenize_pairs(split_pairs, load_model, context),
        ["pair_id", "split"],
        load_model,
        score,
        output_schema,
    )
    _write(scored.select("pair_id", *map(_logprob_sums, SIDES), "split"), folder)


def read_reference_logprobs(spark: SparkSession, folder: str) -> DataFrame:
    return _read_feed(spark, folder, _LOGPROB_SUMS_SCHEMA)
