"""Tokenize a batch of texts by encoding each distinct segment only once."""

import os
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from trajkit.llm.words import split_at_offsets, concat_texts, release_memory

MAX_CACHED_SEGMENTS = 1_000_000
# Every call scans the whole cache, so use large batches to amortize the cost.
BYTES_PER_CALL = 4 * 2**20

_SEGMENTS_PER_BATCH = 16_384

Encoder = Callable[[list[str]], list[bytes]]


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the bytes of a tokenizer file. Relative paths are resolved against ``$TOKENIZER_DIR`` if it is set."""
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), path), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def id_bytes(ids: list[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers, the format used by all operators."""
    return struct.pack(f"<{len(ids)}I", *ids)


class SegmentCache:
    """Per-task cache mapping segments to token ids. It is cleared once it exceeds its capacity."""

    def __init__(self, capacity: int = MAX_CACHED_SEGMENTS):
        self._capacity = capacity
        self._segments = self._ids = pa.array([], pa.large_binary())

    def _places(
        self, distinct_segments: pa.LargeBinaryArray, encode: Encoder
    ) -> np.ndarray:
        """Return the cache index of each segment, encoding and inserting any cache misses."""
        if len(self._segments) > self._capacity:
            self._segments = self._ids = pa.array([], pa.large_binary())
        # Build the hash table on the batch and probe it with the cache, which keeps the table small.
        batch_indices = (
            pc.index_in(self._segments, distinct_segments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = distinct_segments.filter(cache_indices < 0).cast(pa.large_string())
        cache_indices[cache_indices < 0] = len(self._segments) + np.arange(len(misses))
        chunks = (
            misses.slice(start, _SEGMENTS_PER_BATCH).to_numpy(zero_copy_only=False)
            for start in range(0, len(misses), _SEGMENTS_PER_BATCH)
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    pa.array(encode(chunk.tolist()), pa.large_binary())
                    for chunk in chunks
                ),
            ]
        )
        self._segments = pa.concat_arrays(
            [self._segments, misses.cast(pa.large_binary())]
        )
        return cache_indices

    def ids(
        self, data: bytes, offsets: np.ndarray, is_boundary: np.ndarray, encode: Encoder
    ) -> pa.LargeBinaryArray:
        """Return the token ids of the texts delimited by ``offsets``. ``is_boundary`` flags bytes that always start a token."""
        is_boundary = np.append(is_boundary, True)
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        segments = split_at_offsets(data, starts).dictionary_encode()
        cache_indices = self._places(segments.dictionary, encode)[
            segments.indices.to_numpy()
        ]
        release_memory()
        ids, id_offsets = concat_texts(self._ids.take(cache_indices))
        return split_at_offsets(ids, id_offsets[np.searchsorted(starts, offsets)])
