"""Lightweight tokenisers, chat models, scoring models and text encoders loaded from the ``networks`` table.

They implement the same interfaces as a large model and are meant for testing jobs on ordinary executors.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, desc, explode, lit, size

from trajkit.models.nucleus import sample_top_p
from trajkit.models.recurrence import PackedSequences, batch_by_length
from trajkit.models.vocabulary import END_OF_TURN, VocabularyTrie
from trajkit.operators.inference import SamplingParams
from trajkit.operators.relational import latest
from trajkit.operators.skew import fits_broadcast
from trajkit.sources.schemas import TABLE_SCHEMAS
from trajkit.sources.tables import create_small_dataframe

BASE_MODEL = "example-org/Quorvel-1B-Chat"
TEXT_ENCODER = "example-org/text-encoder"
TONE_CLASSIFIER = "example-org/tone-ranker"
ENCODER_CONTEXT = 512
REPLY_CUE = "assistant:\n"
# Sized so that the logits for one block of tokens fit in the CPU cache.
ROWS_PER_BLOCK = 96
DRAWS_PER_BLOCK = 2 * ROWS_PER_BLOCK

_LISTS = ("pieces", "decay", "embedding", "head", "bias")
_TOKEN_IDS = pa.list_(pa.int32())
# Up to this magnitude, exp(x) and sums of such values stay well within range, even in single precision.
_SAFE_EXPONENT = 70


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


class _SoftmaxHead:
    """Output layer of a chat model. The bias is folded into the weights via an extra hidden unit fixed at 1."""

    def __init__(self, head: np.ndarray, bias: np.ndarray):
        self._by_token = np.column_stack([head, bias])
        self._by_value = self._by_token.T.copy()
        self._ones = np.ones(len(bias))
        self._may_overflow = np.abs(self._by_token).sum(axis=1).max() > _SAFE_EXPONENT

    @staticmethod
    def hidden(states: np.ndarray) -> np.ndarray:
        return np.concatenate([np.tanh(states), np.ones((len(states), 1))], axis=1)

    def fill(self, exp_logits: np.ndarray, hidden: np.ndarray) -> np.ndarray | float:
        """Write unnormalised next-token probabilities to ``exp_logits`` and return the shift subtracted from the logits."""
        np.matmul(hidden, self._by_value, out=exp_logits)
        shift = 0.0
        if self._may_overflow:
            shift = exp_logits.max(axis=1)
            exp_logits -= shift[:, None]
        np.exp(exp_logits, out=exp_logits)
        return shift

    def read(
        self, hidden: np.ndarray, tokens: np.ndarray, kept: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return each row's token log-probability and softmax denominator.

        If ``kept`` is given, the unnormalised probabilities are written to it.
        """
        logits = np.einsum("ij,ij->i", hidden, self._by_token.take(tokens, axis=0))
        exp_sums = np.empty(len(tokens))
        buffer = np.empty((ROWS_PER_BLOCK, len(self._ones))) if kept is None else None
        for start in range(0, len(tokens), ROWS_PER_BLOCK):
            block = slice(start, min(start + ROWS_PER_BLOCK, len(tokens)))
            exp_logits = buffer[: block.stop - start] if kept is None else kept[block]
            logits[block] -= self.fill(exp_logits, hidden[block])
            np.matmul(exp_logits, self._ones, out=exp_sums[block])
        return logits - np.log(exp_sums), exp_sums


@dataclass(frozen=True)
class Network:
    """A vocabulary (``pieces``) and the weights of a recurrent layer that sums embeddings with exponential ``decay``."""

    pieces: list[str]
    decay: np.ndarray
    embedding: np.ndarray
    head: np.ndarray
    bias: np.ndarray
    pad_token_id = END_OF_TURN

    @classmethod
    def of(cls, row: Row) -> "Network | None":
        """Build a network from a table row, or return None if the row is invalid."""
        pieces, *weights = arrays = [row[name] for name in _LISTS]
        if not all(arrays) or any(None in values for values in arrays):
            return None
        decay, embedding, head, bias = map(np.array, weights)
        shapes_valid = (
            len(embedding) == len(pieces) * len(decay)
            and len(head) == len(bias) * len(decay)
            and len(pieces) > 1
        )
        values_valid = (
            all(math.isfinite(sum(values)) for values in weights)
            and 0 <= decay.min()
            and decay.max() <= 1
        )
        num_outputs = {"chat": len(pieces), "reward": 1, "tone": 2}.get(
            row.kind, len(bias)
        )
        if not (shapes_valid and values_valid and len(bias) == num_outputs):
            return None
        return cls(
            pieces,
            decay,
            embedding.reshape(len(pieces), -1),
            head.reshape(len(bias), -1),
            bias,
        )

    @classmethod
    def find(cls, networks: DataFrame, kind: str, model_path: str) -> "Network | None":
        """Return the latest network with the given kind and path, or None if it is missing or invalid."""
        matching_df = networks.filter(
            (col("kind") == kind) & (col("model_path") == model_path)
        )
        row = matching_df.orderBy(desc("network_id")).first()
        return row and cls.of(row)

    @classmethod
    def required(cls, networks: DataFrame, kind: str, model_path: str) -> "Network":
        if (network := cls.find(networks, kind, model_path)) is None:
            raise ValueError(f"There is no sound {kind} model at {model_path}.")
        return network

    @cached_property
    def _vocabulary(self) -> VocabularyTrie:
        return VocabularyTrie(self.pieces)

    def _cut(
        self, texts: Sequence[str], max_tokens: int | None = None
    ) -> list[np.ndarray]:
        turns = self._vocabulary.turns(pa.array(texts, pa.string()), max_tokens)
        return [tokens[:-1][:max_tokens] for tokens in turns.to_numpy(False)]

    def tokenize(
        self, conversations: pa.ListArray, max_tokens: int | None
    ) -> pa.ListArray:
        """Tokenise conversations in the model's chat format. Duplicate turns are tokenised only once."""
        roles, contents = (
            texts.fill_null("") for texts in conversations.flatten().flatten()
        )
        texts = pc.binary_join_element_wise(roles, contents, ":\n").dictionary_encode()
        turns = self._vocabulary.turns(texts.dictionary, max_tokens).take(texts.indices)
        offsets = conversations.offsets.to_numpy()
        sequences = pa.ListArray.from_arrays(
            turns.offsets.take(offsets - offsets[0]), turns.values
        )
        if (
            max_tokens is None
            or np.diff(sequences.offsets).max(initial=0) <= max_tokens
        ):
            return sequences
        return pa.array(
            [tokens[:max_tokens] for tokens in sequences.to_numpy(False)], _TOKEN_IDS
        )

    def _last_states(self, sequences: Sequence[np.ndarray]) -> np.ndarray:
        """Return each sequence's final state: the sum of its embeddings, each decayed once per subsequent token."""
        max_length = max(map(len, sequences), default=0)
        decay_powers = np.vstack(
            [np.ones_like(self.decay), np.tile(self.decay, (max_length, 1))]
        ).cumprod(axis=0)
        states = np.empty((len(sequences), len(self.decay)))
        for state, tokens in zip(states, sequences):
            np.einsum(
                "ij,ij->j",
                decay_powers[: len(tokens)],
                self.embedding.take(tokens[::-1], axis=0),
                out=state,
            )
        return states

    def _outputs(self, states: np.ndarray) -> np.ndarray:
        return np.tanh(states) @ self.head.T + self.bias

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        """Embed each text, truncated to the context length. Rounding is independent of the other texts in the batch."""
        return np.array(
            [
                self._outputs(state)
                for state in self._last_states(self._cut(texts, ENCODER_CONTEXT))
            ]
        )

    def informality(self, texts: Sequence[str]) -> np.ndarray:
        """Return a tone classifier's probability that each text is informal."""
        return np.exp(_log_softmax(self.embed(texts))[:, 1])

    def rewards(self, sequences: pa.ListArray) -> np.ndarray:
        return np.array(
            [
                self._outputs(state)[0]
                for state in self._last_states(sequences.to_numpy(False))
            ]
        )

    def logprobs(self, sequences: pa.ListArray, starts: np.ndarray) -> pa.ListArray:
        softmax = _SoftmaxHead(self.head, self.bias)
        tokens = sequences.to_numpy(False)
        logprobs = [None] * len(tokens)
        for batch in batch_by_length(np.diff(sequences.offsets)):
            packed = PackedSequences(tokens[batch], self.decay, self.embedding)
            for packed_idx, seq_idx in enumerate(batch):
                hidden = softmax.hidden(
                    packed.states.take(
                        packed.rows(packed_idx)[starts[seq_idx] : -1], axis=0
                    )
                )
                logprobs[seq_idx] = softmax.read(
                    hidden, tokens[seq_idx][starts[seq_idx] :]
                )[0]
        return pa.array(logprobs, pa.list_(pa.float64()))

    @property
    def weights(self) -> np.ndarray:
        return np.concatenate(
            [self.decay, self.embedding, self.head, self.bias], axis=None
        )

    def with_weights(self, weights: np.ndarray) -> "Network":
        """Decays are kept between 0 and 1, without which the network would count as damaged."""
        hidden_size = len(self.decay)
        decay, embedding, head, bias = np.split(
            weights, np.cumsum([hidden_size, self.embedding.size, self.head.size])
        )
        return Network(
            self.pieces,
            decay.clip(0, 1),
            embedding.reshape(-1, hidden_size),
            head.reshape(-1, hidden_size),
            bias,
        )

    def gradient(
        self, sides: Sequence[pa.ListArray], starts: np.ndarray, loss_grad_fn: Callable
    ) -> np.ndarray:
        softmax = _SoftmaxHead(self.head, self.bias)
        records = list(zip(*(side.to_numpy(False) for side in sides)))
        lengths = np.array([sum(map(len, record)) for record in records], int)
        grad_decay = np.zeros_like(self.decay)
        grad_embedding = np.zeros_like(self.embedding)
        grad_head = np.zeros((len(self.decay) + 1, len(self.bias)))
        exp_logits = np.empty((lengths.max(initial=0), len(self.bias)))

        def backprop_head(record_idx: int, states: np.ndarray) -> np.ndarray:
            targets = [tokens[starts[record_idx] :] for tokens in records[record_idx]]
            hidden = softmax.hidden(states)
            tokens = np.concatenate(targets)
            logprobs, exp_sums = softmax.read(hidden, tokens, exp_logits)
            bounds = pairwise(accumulate(map(len, targets), initial=0))
            grad_logprobs = np.concatenate(
                loss_grad_fn(record_idx, [logprobs[start:end] for start, end in bounds])
            )[:, None]
            scaled_hidden = grad_logprobs / exp_sums[:, None] * hidden
            head_sums = np.empty_like(states)
            for start in range(0, len(tokens), ROWS_PER_BLOCK):
                block = slice(start, min(start + ROWS_PER_BLOCK, len(tokens)))
                np.matmul(exp_logits[block], self.head, out=head_sums[block])
                grad_head[:] -= scaled_hidden[block].T @ exp_logits[block]
            flat_indices = tokens[:, None] + np.arange(
                0, grad_head.size, len(self.bias)
            )
            np.add.at(
                grad_head.reshape(-1),
                flat_indices.ravel(),
                (grad_logprobs * hidden).ravel(),
            )
            return (
                grad_logprobs
                * (self.head.take(tokens, axis=0) - head_sums / exp_sums[:, None])
                * (1 - hidden**2)[:, :-1]
            )

        for batch in batch_by_length(lengths):
            packed = PackedSequences(
                [tokens for record_idx in batch for tokens in records[record_idx]],
                self.decay,
                self.embedding,
            )
            grad_states = np.zeros_like(packed.states)
            for record_idx, packed_indices in zip(
                batch, np.arange(len(batch) * len(sides)).reshape(len(batch), -1)
            ):
                rows = np.concatenate(
                    [
                        packed.rows(packed_idx)[starts[record_idx] : -1]
                        for packed_idx in packed_indices
                    ]
                )
                grad_states[rows] = backprop_head(
                    record_idx, packed.states.take(rows, axis=0)
                )
            for total_grad, batch_grad in zip(
                (grad_decay, grad_embedding), packed.gradients(grad_states)
            ):
                total_grad += batch_grad
        return np.concatenate(
            [grad_decay, grad_embedding, grad_head[:-1].T, grad_head[-1]], axis=None
        )

    def reply(
        self, prompts: pa.ListArray, seeds: np.ndarray, sampling: SamplingParams
    ) -> tuple[pa.ListArray, pa.Array]:
        max_tokens, (reply_prefix,) = sampling.max_prompt_tokens, self._cut([REPLY_CUE])
        prompt_tokens = self.tokenize(prompts, max_tokens).to_numpy(False)
        unique_prompts = {}
        inverse = [
            unique_prompts.setdefault(tokens.tobytes(), len(unique_prompts))
            for tokens in prompt_tokens
        ]
        states = self._last_states(
            [
                np.append(np.frombuffer(key, np.int32), reply_prefix)[:max_tokens]
                for key in unique_prompts
            ]
        )[inverse]
        softmax = _SoftmaxHead(
            self.head / sampling.temperature, self.bias / sampling.temperature
        )
        uniforms = np.empty((len(seeds), sampling.max_new_tokens))
        buffer = np.empty((DRAWS_PER_BLOCK, len(self.bias)))
        for row, seed in zip(uniforms, seeds):
            np.random.default_rng(int(seed)).random(out=row)

        def sample_tokens(hidden: np.ndarray, block_uniforms: np.ndarray) -> np.ndarray:
            exp_logits = buffer[: len(hidden)]
            for start in range(0, len(hidden), ROWS_PER_BLOCK):
                softmax.fill(
                    exp_logits[start : start + ROWS_PER_BLOCK],
                    hidden[start : start + ROWS_PER_BLOCK],
                )
            return sample_top_p(exp_logits, block_uniforms, sampling.top_p)

        generated, active = np.full(uniforms.shape, -1, np.int32), np.arange(len(seeds))
        for step in range(sampling.max_new_tokens):
            blocks = (
                slice(start, start + DRAWS_PER_BLOCK)
                for start in range(0, len(active), DRAWS_PER_BLOCK)
            )
            tokens = np.concatenate(
                [
                    sample_tokens(
                        softmax.hidden(states[block]), uniforms[active[block], step]
                    )
                    for block in blocks
                ]
            )
            generated[active, step], unfinished = tokens, tokens != END_OF_TURN
            states, active = (self.decay * states + self.embedding[tokens])[
                unfinished
            ], active[unfinished]
            if not len(active):
                break
        is_token = generated >= 0
        ids = pa.ListArray.from_arrays(
            np.append(0, is_token.sum(axis=1).cumsum()), generated[is_token], _TOKEN_IDS
        )
        return ids, pc.binary_join(
            pa.ListArray.from_arrays(
                ids.offsets, pa.array(self.pieces).take(ids.values)
            ),
            "",
        )


def chat_networks_to_df(
    spark: SparkSession, networks: Mapping[str, Network], first_id: int = 0
) -> DataFrame:
    """Convert chat networks, keyed by ``model_path``, to rows of the ``networks`` table so that runs can load them."""
    rows = [
        {
            "network_id": network_id,
            "model_path": path,
            "kind": "chat",
            "pieces": network.pieces,
        }
        | {
            name: getattr(network, name).astype(np.float32).ravel()
            for name in _LISTS[1:]
        }
        for network_id, (path, network) in enumerate(networks.items(), first_id)
    ]
    return create_small_dataframe(spark, rows, TABLE_SCHEMAS["networks"])


@dataclass(frozen=True)
class SavedNetworks:
    """The valid networks referenced by a set of runs, keyed by kind and path."""

    networks: dict[tuple[str, str], Network]

    @classmethod
    def named_by(
        cls, runs: DataFrame, networks: DataFrame, *shared_paths: str
    ) -> "SavedNetworks":
        """Load the runs' models, checkpoints and reward models, plus the networks at ``shared_paths`` used by all runs."""
        path_array = array(
            "model_name", "checkpoint_path", "reward_model", *map(lit, shared_paths)
        )
        paths_df = runs.select(explode(path_array).alias("model_path"))
        latest_df = latest(
            networks.join(paths_df, "model_path", "semi"),
            ["kind", "model_path"],
            ["network_id"],
        )
        if not fits_broadcast(latest_df, 16 * sum(map(size, _LISTS))):
            raise ValueError(
                "These runs' networks are too large to travel with the tasks. Take one run at a time."
            )
        return cls(
            {
                (row.kind, row.model_path): network
                for row in latest_df.collect()
                if (network := Network.of(row))
            }
        )

    def paths(self, kind: str) -> list[str]:
        return [path for network_kind, path in self.networks if network_kind == kind]

    def load(self, kind: str, path: str) -> Network:
        return self.networks[kind, path]
