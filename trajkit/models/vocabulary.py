"""Vectorised tokenisation of text batches against a vocabulary."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

UNKNOWN_TOKEN, END_OF_TURN = 0, 1

# This byte never occurs in UTF-8, so no token can span two texts.
_END_MARKER = b"\xff"
_DEAD_END, _ROOT = 0, 1
_UTF8_CHAR_LENGTHS = np.repeat(
    np.array([1, 2, 3, 4, 1], np.int32), [0xC0, 0x20, 0x10, 0x08, 0x08]
)


class VocabularyTrie:
    """A byte-level trie of the vocabulary, traversed from all byte positions of a batch at once."""

    def __init__(self, pieces: Sequence[str]):
        token_ids = {
            piece.encode(): token_id
            for token_id, piece in reversed(list(enumerate(pieces)))
            if piece
        }
        token_ids[_END_MARKER] = END_OF_TURN
        prefixes = sorted(
            {piece[:size] for piece in token_ids for size in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes, _ROOT)}
        self._children = np.full(256 * (_ROOT + len(nodes)), _DEAD_END, np.int32)
        for prefix in prefixes[1:]:
            self._children[256 * nodes[prefix[:-1]] + prefix[-1]] = nodes[prefix]
        self._tokens = np.array(
            [-1, *(token_ids.get(prefix, -1) for prefix in prefixes)], np.int32
        )
        self._longest_piece = max(1, *map(len, pieces))

    def _longest_matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest matching token at each byte position and its exclusive end offset."""
        tokens = np.full(len(data), UNKNOWN_TOKEN, np.int32)
        sizes = _UTF8_CHAR_LENGTHS.take(data)
        positions = np.arange(len(data))
        nodes = _ROOT
        depth = 0
        while len(positions):
            nodes = self._children.take(
                256 * np.int32(nodes) + data.take(positions + depth, mode="clip")
            )
            active = np.flatnonzero(nodes != _DEAD_END)
            positions = positions.take(active)
            nodes = nodes.take(active)
            depth = depth + 1
            node_tokens = self._tokens.take(nodes)
            terminal_indices = np.flatnonzero(node_tokens >= 0)
            matched = positions.take(terminal_indices)
            tokens[matched], sizes[matched] = node_tokens.take(terminal_indices), depth
        return tokens, np.arange(len(data)) + sizes

    def turns(self, texts: pa.Array, max_tokens: int | None = None) -> pa.ListArray:
        """Tokenise each text and append the end-of-turn token.

        Uses greedy left-to-right longest matching; an unmatched character becomes the unknown token.
        If ``max_tokens`` is set, only that many leading tokens are reliable and the caller must truncate the rest.
        """
        if max_tokens is not None:
            texts = pc.utf8_slice_codeunits(texts, 0, max_tokens * self._longest_piece)
        data = np.frombuffer(
            _END_MARKER.join([*texts.cast(pa.binary()).to_numpy(False), b""]), np.uint8
        )
        tokens, ends = self._longest_matches(data)
        # A position that no earlier match spans must start a token, so advance from all such positions at once.
        is_start = np.append(
            True, np.maximum.accumulate(ends) == np.arange(1, len(data) + 1)
        )
        positions = np.flatnonzero(is_start[:-1])
        while len(positions):
            positions = ends.take(positions)
            positions = positions[~is_start.take(positions)]
            is_start[positions] = True
        starts = np.flatnonzero(is_start[:-1])
        offsets = np.append(0, np.flatnonzero(data.take(starts) == _END_MARKER[0]) + 1)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), tokens.take(starts)
        )
