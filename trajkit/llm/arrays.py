"""Helpers for processing ragged arrays within a task and serialising them compactly for a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the group id of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows equal in all columns, followed by the end index of the last."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key in ascending order, with the sorted indices at which it occurs."""
    order = np.argsort(keys, kind="stable")
    bounds = run_boundaries(keys[order])
    for start, end in zip(bounds[:-1], bounds[1:]):
        yield int(keys[order[start]]), order[start:end]


def min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value of each group. Group ids are zero-based."""
    minima = np.full(
        group_ids.max(initial=-1) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(minima, group_ids, values)
    return minima


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def columns(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def pack(values: np.ndarray | bytes) -> bytes:
    """Compress values into one blob, avoiding thousands of rows whose overhead would exceed their payload."""
    return zstandard.compress(
        values if isinstance(values, bytes) else values.tobytes(), 1
    )


def unpack(packed: pa.BinaryScalar, dtype: np.typing.DTypeLike) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed.as_buffer()), dtype)


def pack_counts(values: np.ndarray) -> bytes:
    """Compress mostly small integers. Byte shuffling groups the high-order bytes, which compress to almost nothing."""
    return pack(np.ascontiguousarray(values, "<i8").reshape(-1, 1).view(np.uint8).T)


def unpack_counts(packed: pa.BinaryScalar) -> np.ndarray:
    return (
        np.ascontiguousarray(unpack(packed, np.uint8).reshape(8, -1).T)
        .view("<i8")
        .ravel()
    )
