"""Vectorised tokenisation of Arrow text batches, working on UTF-8 bytes to avoid a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from trajkit.llm.arrays import sizes_to_offsets, run_boundaries

# An alphabet is a lookup table that flags which bytes are word characters. Non-ASCII bytes always are.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

# Approximate amount of text that a task processes at a time. Memory usage is about 40 times this size.
SLICE_BYTES = 2 * 2**20


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy()


def release_memory() -> None:
    """Release unused memory. Arrow and NumPy have separate allocators, and neither can reuse what the other retains."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of roughly equal byte size. A slice exceeds ``max_bytes`` by at most one text."""
    offsets = sizes_to_offsets(byte_lengths(texts))
    total_bytes = offsets[-1] + 1
    bounds = run_boundaries(
        offsets[:-1] * -(-total_bytes // max_bytes) // total_bytes
    ).tolist()
    for chunk in map(slice, bounds[:-1], bounds[1:]):
        release_memory()
        yield chunk


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the byte size of the ``text`` column in each."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in split_by_bytes(batch["text"], max_bytes)
    )


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes, and each text's start offset plus the final end offset. Nulls count as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(filled):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_at_offsets(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Return a zero-copy array of the byte ranges between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_byte_ranges(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Return the bytes in each ``[start, end)`` range. Ranges may overlap."""
    return pa.array(
        map(data.__getitem__, map(slice, starts.tolist(), ends.tolist())),
        pa.binary(),
        size=len(starts),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def _join_bytes(strings: pa.LargeBinaryArray, separator: bytes) -> bytes:
    single_list = pa.LargeListArray.from_arrays([0, len(strings)], strings)
    return pc.binary_join(single_list, pa.scalar(separator, pa.large_binary()))[
        0
    ].as_py()


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts. The words of text ``i``, in order, are ``strings[bounds[i] : bounds[i + 1]]``."""

    strings: pa.LargeBinaryArray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, alphabet: bytes = NOT_SPACE, lower: bool = False
    ) -> "Words":
        """Tokenise into maximal runs of ``alphabet`` bytes. ``lower`` lowercases ASCII only. Null texts have no words."""
        data, offsets = concat_texts(texts)
        is_word_byte = np.frombuffer(data.translate(alphabet), bool)
        follows_word_byte = np.concatenate([[False], is_word_byte])
        follows_word_byte[offsets] = False
        is_word_start = is_word_byte & ~follows_word_byte[:-1]
        word_bytes = np.frombuffer(data.lower() if lower else data, np.uint8)[
            is_word_byte
        ]
        strings = split_at_offsets(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
        )
        return cls(strings, np.searchsorted(np.flatnonzero(is_word_start), offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def numbered(self) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Dictionary-encode the words, returning each word's index and the distinct words."""
        encoded = self.strings.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Join the words in each ``[start, end)`` range with single spaces. Ranges must be non-empty."""
        offsets = sizes_to_offsets(byte_lengths(self.strings) + 1)
        return map(
            _join_bytes(self.strings, b" ").__getitem__,
            map(slice, offsets[starts].tolist(), (offsets[ends] - 1).tolist()),
        )
