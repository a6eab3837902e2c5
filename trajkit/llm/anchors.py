"""Content-defined anchors for byte windows (winnowing, Schleimer et al., 2003).

A window's anchor is a substring (its minimizer) selected using only the window's bytes. Identical windows therefore
have identical anchors, and adjacent windows usually share an anchor.
"""

from dataclasses import dataclass

import numpy as np

from trajkit.llm.arrays import run_boundaries, splitmix64_mix

MAX_WINDOW = 2**15

# Positions are stored in 16 bits, so a block plus one window must fit in that range. A block also fits in CPU cache.
_BLOCK_SIZE = 2**15
_POSITION_MASK = np.uint32(0xFFFF)


def _sliding_word_view(data: bytes, dtype: str) -> np.ndarray:
    return np.ndarray(len(data), dtype, data + bytes(8), strides=(1,))


def _mask_leading_bytes(words: np.ndarray, n_bytes: int) -> np.ndarray:
    return (
        words
        if n_bytes >= words.itemsize
        else words & words.dtype.type(256**n_bytes - 1)
    )


def hash_windows(data: bytes, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of the ``width`` bytes at each start offset."""
    words = _sliding_word_view(data, "<u8")
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, width, 8):
        hashes = splitmix64_mix(
            hashes + _mask_leading_bytes(words[starts + offset], width - offset)
        )
    return hashes.view(np.int64)


def _minimizer_positions(words: np.ndarray, n_candidates: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each sliding window of ``n_candidates`` words."""
    keys = ((words * np.uint32(0x9E3779B1)) & ~_POSITION_MASK) | np.arange(
        len(words), dtype=np.uint32
    )
    covered = 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return keys & _POSITION_MASK


@dataclass(frozen=True)
class AnchoredRuns:
    """Runs of consecutive windows that share an anchor: text index, start offset, window count and anchor hash."""

    texts: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(
        cls, data: bytes, offsets: np.ndarray, window_size: int, anchor_size: int
    ) -> "AnchoredRuns":
        """Build runs covering all windows within a single text, as delimited by ``offsets``. Starts index into ``data``."""
        words = _sliding_word_view(data, "<u4")
        n_candidates = window_size - anchor_size + 1
        n_windows = max(len(data) - window_size + 1, 0)
        run_starts = [np.empty(0, np.int64)]
        positions = [np.empty(0, np.int64)]
        for block_start in range(0, n_windows, _BLOCK_SIZE):
            block_words = words[
                block_start : min(block_start + _BLOCK_SIZE, n_windows)
                + n_candidates
                - 1
            ]
            minimizers = _minimizer_positions(
                _mask_leading_bytes(block_words, anchor_size), n_candidates
            )
            boundaries = run_boundaries(minimizers)[:-1]
            run_starts.append(block_start + boundaries)
            positions.append(block_start + minimizers[boundaries].astype(np.int64))
        run_starts = np.concatenate(run_starts)
        positions = np.concatenate(positions)

        starts = np.sort(
            np.concatenate([run_starts, offsets[offsets < n_windows]]), kind="stable"
        )
        texts = np.searchsorted(offsets, starts, "right") - 1
        counts = (
            np.minimum(
                np.append(starts, n_windows)[1:], offsets[texts + 1] - window_size + 1
            )
            - starts
        )
        texts = texts[counts > 0]
        starts = starts[counts > 0]
        counts = counts[counts > 0]
        return cls(
            texts,
            starts,
            counts,
            hash_windows(
                data,
                positions[np.searchsorted(run_starts, starts, "right") - 1],
                anchor_size,
            ),
        )

    def only(self, mask: np.ndarray) -> "AnchoredRuns":
        return AnchoredRuns(
            self.texts[mask], self.starts[mask], self.counts[mask], self.anchors[mask]
        )
