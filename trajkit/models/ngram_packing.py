"""A lossless n-gram encoding that is cheap to shuffle.

An n-gram's anchor is its minimizer: the minimum hash over its short word windows (Schleimer et al., 2003). Equal
n-grams share an anchor, as do most adjacent ones, which are therefore shuffled as a single run of consecutive words
instead of one string each. Common words are dictionary-encoded as two-byte codes, and all others are stored as
literals. Hashes are only used for partitioning, so collisions do not affect the result.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, length, lit, octet_length
from pyspark.sql.types import StructType

from trajkit.functions.text import words
from trajkit.operators.relational import get_shuffle_partitions

TEXT_BYTES_PER_PART = 8 * 2**20
# Minimum size and fraction of the sample used to find the dictionary and the hot anchors, large enough to detect
# every anchor that would skew a partition. These affect performance, never the result.
SAMPLED_BYTES, SAMPLED_SHARE = 4 * 2**20, 1e-4
DICTIONARY_WORDS = 2**16 - 1

_SPELT_OUT = 0
_LONGEST_CODED_WORD = 64
_ANCHOR_WORDS = 3
_MAX_CROWDED_ANCHORS = 2**18
_LEAST_SIGHTINGS = 8
_RUN = ["route", "codes", "spelt"]


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes)).astype(np.int32)


def _concat_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ranges ``[start, start + size)`` and the index of the range each element belongs to."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (starts - _sizes_to_offsets(sizes)[:-1])[range_ids] + np.arange(
        len(range_ids)
    ), range_ids


def _combine_hashes(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    combined = hashes[starts]
    for offset in range(1, width):
        combined = combined * np.uint64(0x9E3779B97F4A7C15) + hashes[starts + offset]
    return combined.view(np.int64)


@dataclass(frozen=True)
class Ngrams:
    """N-grams decoded from packed runs. Each has a ``run`` index, its ``words`` as indices into ``vocabulary``, and an
    ID, ``number``, that only equal n-grams share."""

    run: np.ndarray
    words: np.ndarray
    vocabulary: pa.Array
    number: np.ndarray

    def as_text(self, indices: np.ndarray) -> pa.Array:
        return pc.binary_join_element_wise(
            *map(self.vocabulary.take, self.words[indices].T), " "
        )


@dataclass(frozen=True)
class NgramPacking:
    """Encodes n-grams and assigns them to ``parts`` partitions. Texts must use the same packing to be compared."""

    n: int
    dictionary: pa.Array
    crowded: np.ndarray
    parts: int | None

    @classmethod
    def fit(cls, texts: DataFrame, n: int) -> "NgramPacking":
        """Choose a partition count for the ``reply`` column, and learn its common words and hot anchors from a sample."""
        total_bytes = texts.select(F.sum(octet_length("reply"))).first()[0] or 1
        fraction = min(1.0, max(SAMPLED_BYTES / total_bytes, SAMPLED_SHARE))
        sample = texts.sample(fraction, seed=0)
        sample_words = sample.select(explode(words("reply")).alias("word")).where(
            length("word") <= _LONGEST_CODED_WORD
        )
        common_words = (
            sample_words.groupBy("word")
            .count()
            .orderBy(desc("count"), "word")
            .limit(DICTIONARY_WORDS)
        )
        base_packing = cls(
            n,
            common_words.toArrow()["word"].combine_chunks(),
            np.empty(0, np.int64),
            parts=None,
        )

        num_tasks = get_shuffle_partitions(texts)
        num_partitions = num_tasks * math.ceil(
            total_bytes / TEXT_BYTES_PER_PART / num_tasks
        )
        # A run covers about 20 bytes of text, so an anchor with this many runs would fill a third of a partition.
        min_count = max(_LEAST_SIGHTINGS, fraction * total_bytes / num_partitions / 60)
        anchor_counts = (
            base_packing.packed(sample)
            .groupBy("route")
            .count()
            .where(col("count") >= min_count)
        )
        hot_anchors = (
            anchor_counts.orderBy(desc("count"))
            .limit(_MAX_CROWDED_ANCHORS)
            .toArrow()["route"]
            .to_numpy()
        )
        return replace(base_packing, crowded=hot_anchors, parts=num_partitions)

    def _anchors(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        width = min(_ANCHOR_WORDS, self.n)
        window_hashes = _combine_hashes(
            hashes, np.arange(len(hashes) - width + 1), width
        )
        anchors = np.minimum.reduce(
            [window_hashes[starts + offset] for offset in range(self.n - width + 1)]
        )
        # A frequent phrase would send all the n-grams around it to one partition. Use their full hash to avoid skew.
        is_hot = np.isin(anchors, self.crowded)
        anchors[is_hot] = _combine_hashes(hashes, starts[is_hot], self.n)
        return anchors

    def _pack(self, tokens: pa.ListArray) -> tuple[np.ndarray, dict[str, pa.Array]]:
        """Split the token lists into runs, and return each run's source row index along with the encoded run columns."""
        encoded = tokens.flatten().dictionary_encode()
        sizes = tokens.value_lengths().to_numpy()
        token_ids = encoded.indices.to_numpy()
        vocabulary = encoded.dictionary
        starts, text_ids = _concat_ranges(
            _sizes_to_offsets(sizes)[:-1], np.maximum(sizes - self.n + 1, 0)
        )
        hashes = pd.util.hash_array(
            vocabulary.to_numpy(zero_copy_only=False), categorize=False
        )
        anchors = self._anchors(hashes[token_ids], starts)
        run_starts = np.flatnonzero(
            (np.diff(text_ids, prepend=-1) != 0) | (np.diff(anchors, prepend=0) != 0)
        )
        lengths = np.diff(run_starts, append=len(starts)) + self.n - 1

        positions, run_indices = _concat_ranges(starts[run_starts], lengths)
        codes = (
            pc.index_in(vocabulary, self.dictionary).fill_null(-1).to_numpy() + 1
        ).astype("<u2")[token_ids[positions]]
        is_literal = codes == _SPELT_OUT
        literal_counts = np.bincount(run_indices[is_literal], minlength=len(run_starts))
        literals = pa.ListArray.from_arrays(
            _sizes_to_offsets(literal_counts),
            vocabulary.take(token_ids[positions[is_literal]]),
        )
        buffers = [
            None,
            pa.py_buffer(2 * _sizes_to_offsets(lengths)),
            pa.py_buffer(codes),
        ]
        return text_ids[run_starts], {
            "route": pa.array(
                anchors[run_starts]
                if self.parts is None
                else anchors[run_starts] % self.parts
            ),
            "codes": pa.Array.from_buffers(pa.binary(), len(run_starts), buffers),
            "spelt": pc.binary_join(literals, " "),
        }

    def packed(
        self, texts: DataFrame, group: Sequence[str] = (), rank: Column | None = None
    ) -> DataFrame:
        """Encode each ``reply`` as runs, with the target partition in ``route``.

        Duplicate runs within a group and batch are merged into one row, with their count in ``copies`` and their
        minimum ``rank``.
        """

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                text_ids, runs = self._pack(batch["tokens"])
                rows = pa.table(
                    runs
                    | {name: batch[name].take(text_ids) for name in (*group, "rank")}
                )
                merged = rows.group_by([*_RUN, *group]).aggregate(
                    [("rank", "min"), ([], "count_all")]
                )
                yield from merged.rename_columns(
                    {"rank_min": "rank", "count_all": "copies"}
                ).to_batches()

        tokenized = texts.select(
            *group, lit(rank).cast("long").alias("rank"), words("reply").alias("tokens")
        )
        fields = [
            *StructType.fromDDL("route bigint, codes binary, spelt string"),
            *tokenized.drop("tokens").schema,
        ]
        return tokenized.mapInArrow(
            pack_batches, StructType(fields).add("copies", "long")
        )

    def in_parts(
        self, texts: DataFrame, group: Sequence[str] = (), rank: Column | None = None
    ) -> DataFrame:
        """Pack the texts, repartition the runs by ``route`` and merge duplicates within each group, in one shuffle."""
        runs = self.packed(texts, group, rank).withColumn(
            "route", col("route").cast("int")
        )
        partitioned = runs.repartitionById(get_shuffle_partitions(runs), "route")
        return partitioned.groupBy(*_RUN, *group).agg(
            F.min("rank").alias("rank"), F.sum("copies").alias("copies")
        )

    def unpack(self, *runs: pa.Table) -> Ngrams:
        """Concatenate the tables of runs in order and decode them into n-grams."""
        combined = pa.concat_tables(
            [table.select(["codes", "spelt"]) for table in runs],
            promote_options="default",
        )
        codes, literals = (column.combine_chunks() for column in combined.columns)
        sizes = pc.binary_length(codes).to_numpy() // 2
        code_buffer = pc.binary_join(
            pa.ListArray.from_arrays([0, len(codes)], codes), b""
        )[0].as_buffer()
        token_ids = np.frombuffer(code_buffer, "<u2").astype(np.int32) - 1
        literal_words = (
            pc.split_pattern(literals.filter(pc.not_equal(literals, "")), " ")
            .flatten()
            .dictionary_encode()
        )
        token_ids[token_ids < 0] = (
            len(self.dictionary) + literal_words.indices.to_numpy()
        )

        starts, run_indices = _concat_ranges(
            _sizes_to_offsets(sizes)[:-1], sizes - self.n + 1
        )
        matrix = np.stack(
            [token_ids[starts + offset] for offset in range(self.n)], axis=1
        )
        keys = pa.Array.from_buffers(
            pa.binary(4 * self.n), len(matrix), [None, pa.py_buffer(matrix.ravel())]
        )
        vocabulary = pa.concat_arrays([self.dictionary, literal_words.dictionary])
        return Ngrams(
            run_indices, matrix, vocabulary, keys.dictionary_encode().indices.to_numpy()
        )
