"""Remove passages that already appear in an earlier document, using super-k-mer partitioning over words.

The minimiser of a window is the minimum hash of its short word n-grams, so equal windows have equal minimisers.
Consecutive windows usually share a minimiser. Each such run (a super-k-mer) is shuffled as a single string to the
minimiser's bucket, so each word is shuffled about three times instead of once per window. Hashes are only used for
partitioning: within a bucket, windows are compared exactly by sorting their words.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    size,
    struct,
)

from trajkit.llm.arrays import (
    groups,
    sizes_to_group_ids,
    pack,
    concat_ranges,
    run_boundaries,
    splitmix64_mix,
    min_per_group,
    unpack,
)
from trajkit.llm.spans import merge_spans
from trajkit.llm.steps import (
    compute_num_buckets,
    repartition_round_robin,
    select_id_and_text,
    settle,
    restore_doc_columns,
)
from trajkit.llm.words import (
    Words,
    hash_strings,
    release_memory,
    split_batches,
    split_by_bytes,
)
from trajkit.operators.relational import with_columns_evaluated_once
from trajkit.operators.skew import fits_broadcast

TEXT_BYTES_PER_BUCKET = 10 * 2**20

_GRAM_WORDS = 8
_FILTER_BITS = 2**26
_SAMPLED_SHARE = 0.02
_COMMON_IN_SAMPLE = 4
_WORDS_PER_SORT = 500_000
_RUN = np.dtype(
    [("doc_id", "<i8"), ("minimiser", "<u8"), ("start", "<i4"), ("end", "<i4")]
)
_SPANS = "doc_id long, start int, end int"
_WORD_AND_SPACE = re.compile(rb"\S+\s*")


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining two shorter, possibly overlapping windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _window_starts(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and first word index of every window that fits within a single text."""
    window_counts = np.maximum(words.counts - width + 1, 0)
    return sizes_to_group_ids(window_counts), concat_ranges(
        words.bounds[:-1], window_counts
    )


def _hash_ngrams(words: Words, width: int) -> np.ndarray:
    word_ids, vocabulary = words.numbered()
    return _rolling_reduce(
        hash_strings(vocabulary)[word_ids],
        width,
        lambda left, right: splitmix64_mix(splitmix64_mix(left) + right),
    )


def _build_frequent_ngram_filter(texts: DataFrame, width: int) -> np.ndarray:
    """Build a fixed-size (8 MB) bitmap of the n-grams that are frequent in a sample. It only affects load balancing."""

    def emit_ngram_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"])
            hashes = _hash_ngrams(words, width)[_window_starts(words, width)[1]]
            yield pa.record_batch({"gram": hashes.view(np.int64)})

    sample = texts.sample(_SAMPLED_SHARE, seed=0).mapInArrow(
        emit_ngram_hashes, "gram long"
    )
    frequent = settle(
        sample.groupBy("gram").count().filter(col("count") >= _COMMON_IN_SAMPLE)
    )
    # Raise the threshold if there are enough frequent n-grams to saturate the filter.
    min_count = _COMMON_IN_SAMPLE
    while frequent.filter(col("count") >= min_count).count() > _FILTER_BITS // 16:
        min_count *= 2
    bits = np.zeros(_FILTER_BITS, bool)
    bits[
        frequent.filter(col("count") >= min_count)
        .select("gram")
        .toArrow()["gram"]
        .to_numpy()
        % _FILTER_BITS
    ] = True
    return np.packbits(bits, bitorder="little")


@dataclass(frozen=True)
class _SuperKmerPartitioner:
    """Splits texts into super-k-mers and packs them by bucket."""

    window: int
    gram: int
    buckets: int

    def _runs(
        self, batch: pa.RecordBatch, ngram_filter: np.ndarray
    ) -> tuple[np.ndarray, list[bytes]]:
        words = Words.of(batch["text"])
        hashes = _hash_ngrams(words, self.gram)
        # Rank frequent n-grams last. Otherwise all windows containing a boilerplate phrase would skew one bucket.
        bit_idx = (hashes % np.uint64(_FILTER_BITS)).astype(np.uint32)
        frequent_flag = (ngram_filter[bit_idx >> 3] >> (bit_idx & 7)).astype(
            np.uint64
        ) << np.uint64(63)
        minimisers = _rolling_reduce(
            frequent_flag | (hashes >> np.uint64(1)),
            self.window - self.gram + 1,
            np.minimum,
        )
        text_idx, starts = _window_starts(words, self.window)
        bounds = run_boundaries(text_idx, minimisers[starts])
        text_idx = text_idx[bounds[:-1]]
        first = starts[bounds[:-1]]
        end = starts[bounds[1:] - 1] + self.window
        fields = (
            batch["doc_id"].to_numpy()[text_idx],
            minimisers[first],
            first - words.bounds[text_idx],
            end - words.bounds[text_idx],
        )
        return np.asarray(np.rec.fromarrays(fields, dtype=_RUN)), list(
            words.phrases(first, end)
        )

    def parcels(
        self, batch: pa.RecordBatch, ngram_filter: np.ndarray
    ) -> pa.RecordBatch:
        runs, strings = self._runs(batch, ngram_filter)
        # A string that appears in an earlier document of this batch is a known duplicate. Shuffle it without its
        # text, and partition it by document instead of by minimiser so that duplicates do not skew any bucket.
        string_ids = (
            pa.array(strings, pa.large_binary()).dictionary_encode().indices.to_numpy()
        )
        is_duplicate = (
            runs["doc_id"] > min_per_group(string_ids, runs["doc_id"])[string_ids]
        )
        strings = np.where(is_duplicate, b"", np.array(strings, object))
        partition_hash = splitmix64_mix(
            np.where(is_duplicate, runs["doc_id"].astype(np.uint64), runs["minimiser"])
        )
        rows = [
            {
                "bucket": bucket,
                "runs": pack(runs[indices]),
                "strings": pack(b"\n".join(strings[indices])),
            }
            for bucket, indices in groups(partition_hash % np.uint64(self.buckets))
        ]
        schema = pa.schema(
            {"bucket": pa.int32(), "runs": pa.binary(), "strings": pa.binary()}
        )
        return pa.RecordBatch.from_pylist(rows, schema)


def _rank_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.unique((left.astype(np.int64) << 32) | right, return_inverse=True)[1]


def _find_repeated_runs(
    strings: list[bytes], doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the string index, start and end of each run of windows that also occur under a smaller document id."""
    words = Words.of(pa.array(strings, pa.large_binary()))
    string_idx, starts = _window_starts(words, window)
    # Prefix doubling: after a few rounds of sorting by rank pairs, windows share a rank only if they are equal.
    ranks = _rolling_reduce(words.numbered()[0], window, _rank_pairs)[starts]
    is_repeated = min_per_group(ranks, doc_ids[string_idx])[ranks] < doc_ids[string_idx]
    string_idx, starts = (
        string_idx[is_repeated],
        (starts - words.bounds[string_idx])[is_repeated],
    )
    bounds = run_boundaries(string_idx, starts - np.arange(len(starts)))
    first, last = bounds[:-1], bounds[1:] - 1
    return string_idx[first], starts[first], starts[last] + window


def _spans(doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
        }
    )


def _find_bucket_repeats(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans of one bucket. Strings are deduplicated as they are read."""
    release_memory()
    string_to_id = {b"": 0}
    run_string_ids = []
    runs = []
    for batch in batches:
        for packed_runs, packed_strings in zip(batch["runs"], batch["strings"]):
            runs.append(unpack(packed_runs, _RUN))
            unpacked_strings = unpack(packed_strings, np.uint8).tobytes().split(b"\n")
            run_string_ids += [
                string_to_id.setdefault(string, len(string_to_id))
                for string in unpacked_strings
            ]
    runs, string_ids, strings = (
        np.concatenate(runs),
        np.array(run_string_ids),
        list(string_to_id),
    )
    is_duplicate = (string_ids == 0) | (
        runs["doc_id"] > min_per_group(string_ids, runs["doc_id"])[string_ids]
    )
    yield _spans(
        runs["doc_id"][is_duplicate],
        runs["start"][is_duplicate],
        runs["end"][is_duplicate],
    )

    # Distinct strings can only share a window if they have the same minimiser.
    runs, string_ids = runs[~is_duplicate], string_ids[~is_duplicate]
    _, minimiser_ids, run_counts = np.unique(
        runs["minimiser"], return_inverse=True, return_counts=True
    )
    word_counts = np.bincount(minimiser_ids, runs["end"] - runs["start"]) * (
        run_counts > 1
    )
    chunk_ids = np.where(run_counts > 1, np.cumsum(word_counts) // _WORDS_PER_SORT, -1)[
        minimiser_ids
    ]
    for indices in (
        indices for chunk_id, indices in groups(chunk_ids) if chunk_id >= 0
    ):
        candidates = runs[indices]
        run_idx, start, end = _find_repeated_runs(
            [strings[i] for i in string_ids[indices]], candidates["doc_id"], window
        )
        yield _spans(
            candidates["doc_id"][run_idx],
            candidates["start"][run_idx] + start,
            candidates["start"][run_idx] + end,
        )


def find_repeated_spans(
    docs: DataFrame, window: int = 50, bucket_bytes: int = TEXT_BYTES_PER_BUCKET
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` (exclusive, in words) of spans that cover all repeated windows.

    A window is repeated if the same word sequence occurs in a document with a smaller id. Spans may overlap.
    One bucket is used per ``bucket_bytes`` of text, so task memory does not grow with the corpus.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts = select_id_and_text(docs).dropna()
    num_buckets = compute_num_buckets(
        texts, texts.select(F.sum(octet_length("text"))).first()[0] or 0, bucket_bytes
    )
    partitioner = _SuperKmerPartitioner(
        window, min(_GRAM_WORDS, (window + 1) // 2), num_buckets
    )
    ngram_filter = docs.sparkSession.sparkContext.broadcast(
        _build_frequent_ngram_filter(texts, partitioner.gram)
    )

    def pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            partitioner.parcels(batch, ngram_filter.value)
            for batch in split_batches(batches)
        )

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_bucket_repeats(batches, window)

    packed_runs = texts.mapInArrow(pack_runs, "bucket int, runs binary, strings binary")
    return (
        repartition_round_robin(packed_runs, "bucket")
        .groupBy("bucket")
        .applyInArrow(find_repeats, _SPANS)
    )


def _remove_word_spans(text: str, spans: list[dict]) -> str:
    """Remove the words in ``spans`` from the text, along with each word's trailing whitespace."""
    words = _WORD_AND_SPACE.findall(text.encode())
    for span in reversed(spans):
        del words[span["start"] : span["end"]]
    return b"".join(words).rstrip().decode()


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    n_words = np.concatenate(
        [Words.of(texts[chunk]).counts for chunk in split_by_bytes(texts)]
    )
    has_spans = pc.and_(texts.is_valid(), spans.is_valid())
    replacements = map(
        _remove_word_spans,
        texts.filter(has_spans).to_pylist(),
        spans.filter(has_spans).to_pylist(),
    )
    cleaned_texts = pc.replace_with_mask(
        texts, has_spans, pa.array(replacements, texts.type)
    )
    return pa.StructArray.from_arrays(
        [cleaned_texts, pa.array(n_words)], ["text", "n_words"]
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, bucket_bytes: int = TEXT_BYTES_PER_BUCKET
) -> DataFrame:
    """Remove every word covered by a repeated window from ``text``; see ``find_repeated_spans``.

    Words are split on ASCII whitespace and compared exactly, and repeats are detected on the original input. The first
    occurrence of a passage is kept, as are repeats within one document. Whitespace between kept words is preserved.
    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``, replacing any existing columns with those
    names; all other columns pass through.

    Texts with nothing to remove, including null and empty ones, are unchanged. Rows with a null id are not modified
    and do not affect other rows. Duplicate rows count as one document and get the same result. A very long text is
    processed in a single task, using about 40 times its size in memory. Empty input produces empty output.
    """
    spans = settle(
        merge_spans(find_repeated_spans(docs, window, bucket_bytes), "doc_id")
    )
    if fits_broadcast(spans, 64 + 32 * size("spans")):
        spans = broadcast(spans)
    cleaned = arrow_udf(_cut, "text string, n_words long")(
        col("doc.text").cast("string"), "spans"
    )
    joined = with_columns_evaluated_once(
        docs.select("doc_id", struct("*").alias("doc")).join(spans, "doc_id", "left"),
        cut=cleaned,
    )
    removed_spans = coalesce("spans", array())
    n_removed = aggregate(
        removed_spans,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    count_cols = {"n_words": col("cut.n_words"), "n_removed": n_removed}
    return restore_doc_columns(
        joined, text=col("cut.text"), **count_cols, removed_spans=removed_spans
    )
