"""Exponentially decayed sums over batches of token sequences. Each sequence's rounding is independent of the others."""

from collections.abc import Sequence

import numpy as np

TOKENS_PER_LOT = 2**16


def batch_by_length(lengths: np.ndarray) -> list[np.ndarray]:
    """Group sequence indices into batches of similar length with a bounded token count."""
    order = np.argsort(lengths, kind="stable")
    batch_ids = np.cumsum(lengths[order] + 1) // TOKENS_PER_LOT
    return np.split(order, np.flatnonzero(np.diff(batch_ids)) + 1) if len(order) else []


class PackedSequences:
    """Sequences packed in time-major order: one row per initial state, then one per first token, and so on.

    Each time step is sorted by descending length, so the active sequences are always a prefix of the previous step.
    """

    def __init__(
        self, sequences: Sequence[np.ndarray], decay: np.ndarray, embedding: np.ndarray
    ):
        self._lengths = np.array(list(map(len, sequences)))
        hidden_size = len(decay)
        self._ranks = np.argsort(np.argsort(-self._lengths))
        self._counts = np.bincount(self._lengths)[::-1].cumsum()[::-1]
        self._firsts = self._counts.cumsum() - self._counts
        self._tokens = np.zeros(self._counts.sum(), int)
        for seq_idx, tokens in enumerate(sequences):
            self._tokens[self.rows(seq_idx)[1:]] = tokens
        self._decays = np.tile(decay, len(sequences))
        self._pieces = len(embedding)
        self._steps = (
            hidden_size
            * np.column_stack([self._firsts[:-1], self._firsts[1:], self._counts[1:]])
        ).tolist()

        self.states = embedding.take(self._tokens, axis=0)
        self.states[: len(sequences)] = 0
        flat_states = self.states.reshape(-1)
        for prev_offset, offset, size in self._steps:
            flat_states[offset : offset + size] += (
                self._decays[:size] * flat_states[prev_offset : prev_offset + size]
            )

    def rows(self, number: int) -> np.ndarray:
        """Return the row indices in ``states`` for sequence ``number``: its initial state, then one per token."""
        return self._firsts[: self._lengths[number] + 1] + self._ranks[number]

    def gradients(self, grad_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients with respect to the decay and the embedding. Modifies ``grad_states`` in place."""
        flat_grad = grad_states.reshape(-1)
        states = self.states.reshape(-1)
        grad_decay = np.zeros_like(self._decays)
        # Backpropagate through time: a state affects all later outputs via the same decay, so accumulate in reverse.
        for prev_offset, offset, size in reversed(self._steps):
            step_grad = flat_grad[offset : offset + size]
            flat_grad[prev_offset : prev_offset + size] += (
                self._decays[:size] * step_grad
            )
            grad_decay[:size] += states[prev_offset : prev_offset + size] * step_grad
        batch_size = len(self._lengths)
        grad_embedding = [
            np.bincount(self._tokens[batch_size:], column, self._pieces)
            for column in grad_states[batch_size:].T
        ]
        return grad_decay.reshape(batch_size, -1).sum(axis=0), np.column_stack(
            grad_embedding
        )
