"""Encode and decode text with a SentencePiece BPE model."""

import heapq
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from trajkit.llm.segments import (
    BYTES_PER_CALL,
    SegmentCache,
    id_bytes,
    broadcast_tokenizer,
)
from trajkit.llm.steps import limit_arrow_batch_size
from trajkit.llm.words import concat_texts, split_by_bytes

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Matches the surrogates that Python's "surrogateescape" handler produces for invalid UTF-8 bytes.
_STRAY_BYTE = re.compile(r"[\udc80-\udcff]")
# Appending this protobuf field to a model disables add_dummy_prefix and remove_extra_whitespaces.
_LEAVE_SPACES_ALONE = bytes([0x1A, 4, 0x18, 0, 0x20, 0])


def merge_symbols(text: str, costs: dict[str, float]) -> list[str]:
    """Split ``text`` into characters and repeatedly merge the lowest-cost adjacent pair, breaking ties leftmost first.

    A heap holds the candidate pairs that form a piece. Each merge pushes up to two new pairs and invalidates those that
    used either of its symbols. Stale entries are deleted lazily: they are detected by their bounds when popped.
    """
    length, get_cost = len(text), costs.get
    # Indexed by a symbol's start position: where it ends, and where the previous symbol starts.
    ends = list(range(1, length + 2))
    prev_starts = list(range(-1, length))
    heap = [
        (cost, i, i + 1, i + 2)
        for i in range(length - 1)
        if (cost := get_cost(text[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (cost := get_cost(text[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (cost, prev_starts[start], start, end))
        if end < length and (cost := get_cost(text[start : ends[end]])) is not None:
            heapq.heappush(heap, (cost, start, end, ends[end]))
    return [text[start:end] for start, end in enumerate(ends[:length]) if end]


class SentencePieceCodec:
    """Per-task encoder and decoder. Uses ``sentencepiece`` to load the vocabulary, normalize text and verify results."""

    def __init__(self, model: bytes):
        self._library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        all_ids = list(range(processor.get_piece_size()))
        pieces = processor.id_to_piece(all_ids)
        is_byte = processor.is_byte(all_ids)
        self._is_control = np.array(processor.is_control(all_ids))
        normal_ids = np.flatnonzero(
            ~(self._is_control | is_byte | processor.is_unknown(all_ids))
        ).tolist()
        self._ids = {pieces[token_id]: id_bytes([token_id]) for token_id in normal_ids}
        self._costs = {
            pieces[token_id]: -score
            for token_id, score in zip(normal_ids, processor.get_score(normal_ids))
        }
        self._unknown = id_bytes([processor.unk_id()])
        self._marks = (processor.bos_id(), processor.eos_id())
        bytes_by_id = {
            token_id: int(pieces[token_id][3:5], 16)
            for token_id in itertools.compress(all_ids, is_byte)
        }
        self._byte_ids = {
            byte: id_bytes([token_id]) for token_id, byte in bytes_by_id.items()
        }

        surfaces = {
            token_id: pieces[token_id].replace(SPACE_MARK, " ").encode()
            for token_id in normal_ids
        }
        surfaces |= {token_id: bytes([byte]) for token_id, byte in bytes_by_id.items()}
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self._surfaces = pa.array(
            [surfaces.get(token_id, b"") for token_id in all_ids], pa.large_binary()
        )
        adds_dummy_prefix = processor.normalize("a").startswith(SPACE_MARK)
        self._opens_with_added_space = np.array(
            [adds_dummy_prefix and piece.startswith(SPACE_MARK) for piece in pieces]
        )

        # Characters that are never adjacent in any piece cannot be merged, so text can be split into short segments.
        self._may_join = np.zeros((256, 256), bool)
        self._may_join[:, 0x80:0xC0] = True
        for left, right in {
            pair for piece in self._ids for pair in itertools.pairwise(piece)
        }:
            self._may_join[left.encode()[-1], right.encode()[0]] = True
        self._cache = SegmentCache()
        self._segment_checker = sentencepiece.SentencePieceProcessor(
            model_proto=model + _LEAVE_SPACES_ALONE
        )

    def _encode_segments(self, segments: list[str], verify: bool) -> list[bytes]:
        lookup_id = self._ids.get
        merged = (merge_symbols(segment, self._costs) for segment in segments)
        encoded = [
            b"".join([lookup_id(symbol) or self._spell(symbol) for symbol in symbols])
            for symbols in merged
        ]
        if verify and segments:
            expected = self._segment_checker.encode(segments, num_threads=1)
            _check_matches_library(
                self._with_fused_unknowns(encoded), map(id_bytes, expected), "encodes"
            )
        return encoded

    def _spell(self, character: str) -> bytes:
        return (
            b"".join(map(self._byte_ids.get, character.encode()))
            if self._byte_ids
            else self._unknown
        )

    def _with_fused_unknowns(self, encoded: list[bytes]) -> list[bytes]:
        """Collapse consecutive unknown ids into one if the vocabulary has no byte fallback."""
        if self._byte_ids:
            return encoded
        sequences = [np.frombuffer(ids, "<u4") for ids in encoded]
        return [
            ids[
                (ids != self._library.unk_id()) | (np.diff(ids, prepend=-1) != 0)
            ].tobytes()
            for ids in sequences
        ]

    def encode(self, texts: list[str], marks: bool, verify: bool) -> list[bytes]:
        data, offsets = concat_texts(
            pa.array(
                [self._library.normalize(text) for text in texts], pa.large_string()
            )
        )
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = ~self._may_join.ravel()[
            (np.roll(byte_values, 1).astype(np.uint16) << 8) | byte_values
        ]
        packed_ids = self._cache.ids(
            data,
            offsets,
            is_boundary,
            lambda segments: self._encode_segments(segments, verify),
        )
        encoded = self._with_fused_unknowns(packed_ids.to_pylist())
        if not marks:
            return encoded
        bos, eos = (
            b"" if token_id < 0 else id_bytes([token_id]) for token_id in self._marks
        )
        return [bos + ids + eos for ids in encoded]

    def decode(self, encoded: pa.Array, verify: bool) -> list[str]:
        data, offsets = concat_texts(encoded)
        ids = np.frombuffer(data, "<u4")
        bounds = offsets // 4
        surface_bytes, surface_offsets = concat_texts(self._surfaces.take(ids))
        sequences = np.split(ids, bounds[1:])[:-1]
        texts = []
        for sequence, sequence_start in zip(sequences, bounds):
            is_control = self._is_control[sequence]
            # A multi-byte character cannot span a control token.
            byte_ranges = itertools.pairwise(
                surface_offsets[
                    sequence_start + np.r_[0, np.flatnonzero(is_control), len(sequence)]
                ]
            )
            text = "".join(
                _decode_utf8_lossy(surface_bytes[start:end])
                for start, end in byte_ranges
            )
            texts.append(
                text[self._opens_with_added_space[sequence[~is_control][:1]].sum() :]
            )
        if verify:
            _check_matches_library(
                texts,
                (self._library.decode(sequence.tolist()) for sequence in sequences),
                "decodes",
            )
        return texts


def _decode_utf8_lossy(spelt: bytes) -> str:
    return _STRAY_BYTE.sub(
        "\N{REPLACEMENT CHARACTER}", spelt.decode(errors="surrogateescape")
    )


def _check_matches_library(actual: list, expected: Iterator, operation: str) -> None:
    if actual != list(expected):
        raise ValueError(
            f"The sentencepiece library {operation} a text otherwise. "
            "Only merge-type vocabularies without user-defined or unused pieces are supported."
        )


class SentencePieceFunctions:
    """Column functions for one SentencePiece model. Ids are a binary column of little-endian unsigned 32-bit integers.

    With ``verify``, every newly encoded segment and every decoded text is checked against the ``sentencepiece``
    library, and any mismatch fails the task. Rows are processed independently and never truncated, so duplicate rows
    produce duplicate results, other columns are ignored, and empty input produces empty output.
    """

    def __init__(self, spark: SparkSession, model_path: str, verify: bool = True):
        limit_arrow_batch_size(spark)
        self._model = broadcast_tokenizer(spark, model_path)
        self._verify = verify

    def encode(self, text: Column | str, marks: bool = True) -> Column:
        """Encode text as token ids, adding the BOS and EOS ids if ``marks`` is set. Null text is treated as empty."""
        model, verify = self._model, self._verify

        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = SentencePieceCodec(model.value)
            for texts in (
                batch[chunk]
                for batch in batches
                for chunk in split_by_bytes(batch, BYTES_PER_CALL)
            ):
                yield pa.array(
                    codec.encode(texts.fill_null("").to_pylist(), marks, verify),
                    pa.binary(),
                )

        return arrow_udf(encode_pieces, "binary")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Null or control-only input gives an empty string; invalid UTF-8 bytes become U+FFFD."""
        model, verify = self._model, self._verify

        def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = SentencePieceCodec(model.value)
            for encoded in (
                batch[chunk] for batch in batches for chunk in split_by_bytes(batch)
            ):
                yield pa.array(codec.decode(encoded, verify), pa.string())

        return arrow_udf(decode_pieces, "string")(ids)
