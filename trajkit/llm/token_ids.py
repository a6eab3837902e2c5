"""Tokenize documents with a ``tokenizers`` vocabulary and split the ids into chunks that fit a training sequence."""

import codecs
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from trajkit.llm.arrays import sizes_to_group_ids, concat_ranges
from trajkit.llm.segments import (
    BYTES_PER_CALL,
    SegmentCache,
    id_bytes,
    broadcast_tokenizer,
)
from trajkit.llm.steps import select_id_and_text
from trajkit.llm.words import (
    split_at_offsets,
    concat_texts,
    release_memory,
    split_batches,
)

# Possible leading bytes of a Unicode whitespace character in UTF-8.
_MAY_START_SPACE = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_STARTS_NON_SPACE = bytes(byte not in _MAY_START_SPACE for byte in range(256))
_IS_LETTER = bytes(byte < 0x80 and chr(byte).isalpha() for byte in range(256))
_IS_PUNCTUATION = bytes(byte in b".,;:!?" for byte in range(256))
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-žА-я]+")

# A byte-level vocabulary maps printable Latin-1 bytes to themselves, and the rest to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def _uses_byte_level_pretokenizer(config: dict) -> bool:
    """Check that the tokenizer splits on the standard byte-level regex and no other setting crosses those splits."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    may_cross_splits = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(r"[\s.,;:!?]|^\w+$", token["content"])
        for token in config["added_tokens"]
    )
    return is_byte_level and not (
        pre_tokenizer["add_prefix_space"]
        or config.get("normalizer")
        or may_cross_splits
    )


def _find_word_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of positions where the byte-level regex is guaranteed to split.

    It splits before a word's leading space, between a letter and punctuation, and after a single newline.
    """
    lookup_tables = _STARTS_NON_SPACE, _IS_LETTER, _IS_PUNCTUATION
    is_non_space, is_letter, is_punctuation = (
        np.frombuffer(data.translate(table), bool) for table in lookup_tables
    )
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[:-1] = (byte_values[:-1] == ord(" ")) & is_non_space[1:]
    is_boundary[1:] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[2:] |= (
        (is_letter | is_punctuation)[:-2]
        & (byte_values[1:-1] == ord("\n"))
        & is_non_space[2:]
    )
    return is_boundary


class BatchTokenizer:
    """Produces the same ids as ``tokenizers``, without special tokens. Caches ids per distinct word when safe."""

    def __init__(self, tokenizer_json: bytes):
        self._by_word = _uses_byte_level_pretokenizer(json.loads(tokenizer_json))
        release_memory()
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._cache = SegmentCache()

    def _encode(self, text: str) -> bytes:
        return id_bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_segment(self, segment: str) -> bytes:
        if not _PLAIN_WORD.fullmatch(segment):
            return self._encode(segment)
        # The pre-tokenizer would not split this segment. Calling the BPE model directly takes a third of the time.
        byte_level_text = codecs.charmap_decode(
            segment.encode(), "strict", _BYTE_CHARACTERS
        )[0]
        return id_bytes([token.id for token in self._model.tokenize(byte_level_text)])

    def ids(self, texts: pa.Array) -> pa.LargeBinaryArray:
        if not self._by_word:
            return pa.array(
                map(self._encode, texts.fill_null("").to_pylist()), pa.large_binary()
            )
        data, offsets = concat_texts(texts)
        return self._cache.ids(
            data,
            offsets,
            _find_word_boundaries(data),
            lambda misses: list(map(self._encode_segment, misses)),
        )


def _pieces(
    doc_ids: pa.Array, token_ids: pa.LargeBinaryArray, max_tokens: int
) -> pa.RecordBatch:
    data, offsets = concat_texts(token_ids)
    token_counts = np.diff(offsets) // 4
    chunk_counts = -(-token_counts // max_tokens)
    doc_idx = sizes_to_group_ids(chunk_counts)
    chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    ends = token_counts[doc_idx] - max_tokens * (chunk_counts[doc_idx] - 1 - chunk_idx)
    starts = np.maximum(ends - max_tokens, 0)
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": chunk_idx.astype(np.int32),
        "start": starts,
        "length": ends - starts,
        "ids": split_at_offsets(
            data, np.append(offsets[doc_idx] + 4 * starts, len(data))
        ).cast(pa.binary()),
    }
    return pa.record_batch(columns)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit) for each document chunk.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than ``max_tokens`` are
    split, and every chunk except the first is full. A null or empty text produces one chunk containing only ``end_id``.
    Document ids are passed through, so they may be null, and duplicate rows produce duplicate chunks. Other columns are
    ignored. Empty input produces empty output.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BatchTokenizer(tokenizer_broadcast.value)
        end_token, separator = (
            pa.scalar(value, pa.large_binary()) for value in (id_bytes([end_id]), b"")
        )
        for batch in split_batches(batches, BYTES_PER_CALL):
            token_ids = pc.binary_join_element_wise(
                tokenizer.ids(batch["text"]), end_token, separator
            )
            yield _pieces(batch["doc_id"], token_ids, max_tokens)

    return select_id_and_text(docs).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )
