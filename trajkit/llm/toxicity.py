"""Predict document toxicity on an ordinal scale of severity grades."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    lit,
    size,
    xxhash64,
)

from trajkit.llm.arrays import sizes_to_group_ids
from trajkit.llm.ordinal import (
    Derivatives,
    SparseMatrix,
    exceedance_probabilities,
    derivatives,
    fit_ordinal,
)
from trajkit.llm.steps import select_id_and_text, settle
from trajkit.llm.vectors import to_list_array
from trajkit.llm.words import (
    LETTERS_AND_DIGITS,
    Words,
    byte_lengths,
    hash_strings,
    split_batches,
    split_by_bytes,
)
from trajkit.sources.scratch import release_materialized

MAX_EXAMPLES = 50_000

# Capped because each task sends one gradient to the driver per pass.
_MAX_FITTING_TASKS = 8
_STEM_BYTES = 4
# Added to each text's word count so that a single word cannot dominate the score of a very short text.
_PADDING_WORDS = 50
_BLOCK_DTYPES = {"grades": "<i4", "sizes": "<i4", "features": "<i4", "values": "<f4"}


def _extract_features(
    texts: pa.Array, vocab: np.ndarray | None = None
) -> tuple[SparseMatrix, np.ndarray]:
    """Return a sparse feature matrix with one row per text, and the feature hash of each column.

    The columns are the sorted hashes in ``vocab`` if given, otherwise all hashes found in the texts. Features are
    lowercased words and their stems, which generalise to suffixes not seen in training. Each value is the square
    root of the feature count after dividing it by the square root of the padded text length.
    """
    words = Words.of(texts, LETTERS_AND_DIGITS, lower=True)
    word_ids, unique_words = words.numbered()
    stems = pc.binary_slice(unique_words, 0, _STEM_BYTES).dictionary_encode()
    hashes = np.array(
        [
            hash_strings(unique_words),
            ~hash_strings(stems.dictionary)[stems.indices.to_numpy()],
        ]
    ).view(np.int64)
    vocab = np.unique(hashes) if vocab is None else vocab
    cols = (
        pc.index_in(hashes.ravel(), pa.array(vocab))
        .fill_null(-1)
        .to_numpy()
        .reshape(2, -1)
        .copy()
    )
    cols[1, byte_lengths(unique_words) < _STEM_BYTES] = -1
    cols = cols[:, word_ids]
    cell_keys, counts = np.unique(
        ((sizes_to_group_ids(words.counts) << 32) | cols)[cols >= 0], return_counts=True
    )
    rows = cell_keys >> 32
    values = np.sqrt(counts / (words.counts[rows] + _PADDING_WORDS) ** 0.5)
    return (
        SparseMatrix(rows, cell_keys & 0xFFFFFFFF, values, (len(texts), len(vocab))),
        vocab,
    )


def _find_recurring_features(examples: DataFrame) -> np.ndarray:
    """Return the sorted hashes of features that occur in more than one example. Rarer features would only overfit."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            matrix, hashes = _extract_features(batch["text"])
            yield pa.record_batch(
                {
                    "feature": hashes,
                    "texts": np.bincount(matrix.features, minlength=len(hashes)),
                }
            )

    doc_freqs = (
        examples.mapInArrow(count_features, "feature long, texts long")
        .groupBy("feature")
        .agg(F.sum("texts").alias("n"))
    )
    return np.sort(
        doc_freqs.filter(col("n") > 1).select("feature").toArrow()["feature"].to_numpy()
    )


def _build_training_blocks(
    examples: DataFrame, vocab: np.ndarray, grades: list[int]
) -> DataFrame:
    """Materialise the sparse feature matrix and each example's index into the sorted ``grades``, one row per batch."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            matrix, _ = _extract_features(batch["text"], vocab)
            grade_indices = np.searchsorted(grades, batch["grade"])
            row_sizes = np.bincount(matrix.rows, minlength=len(batch))
            arrays = grade_indices, row_sizes, matrix.features, matrix.values
            packed = [
                [np.asarray(array, dtype).tobytes()]
                for array, dtype in zip(arrays, _BLOCK_DTYPES.values())
            ]
            yield pa.record_batch(packed, list(_BLOCK_DTYPES))

    return settle(
        examples.mapInArrow(
            featurise, ", ".join(f"{name} binary" for name in _BLOCK_DTYPES)
        ),
        "lz4_raw",
    )


def _aggregate_derivatives(
    blocks: DataFrame, width: int, point: np.ndarray, moving: np.ndarray
) -> Derivatives:
    """Sum the loss, gradient and Hessian in one pass over the training blocks.

    Only nonzero parameters are sent to the executors, and only partial sums return to the driver.
    """
    nonzero_indices = np.flatnonzero(point)
    num_params = len(point)
    hessian_dim = len(moving) + len(point) - width
    nonzero_values = point[nonzero_indices]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        params = np.bincount(nonzero_indices, nonzero_values, num_params).astype(float)
        total = np.zeros(1 + num_params + hessian_dim**2)
        for block in (block for batch in batches for block in batch.to_struct_array()):
            grades, row_sizes, *entries = (
                np.frombuffer(block[name].as_buffer(), dtype)
                for name, dtype in _BLOCK_DTYPES.items()
            )
            matrix = SparseMatrix(
                sizes_to_group_ids(row_sizes),
                entries[0].astype(np.intp),
                entries[1],
                (len(grades), width),
            )
            total += np.concatenate(
                derivatives(params, moving, matrix, grades), axis=None
            )
        yield pa.record_batch(
            {"loss": total[:1], "slopes": [total[1:].astype(np.float32).tobytes()]}
        )

    partials = (
        blocks.coalesce(_MAX_FITTING_TASKS)
        .mapInArrow(sum_partition, "loss double, slopes binary")
        .toArrow()
    )
    sums = sum(
        (np.frombuffer(blob.as_buffer(), np.float32) for blob in partials["slopes"]),
        np.zeros(num_params + hessian_dim**2),
    )
    return (
        sum(partials["loss"].to_pylist()),
        sums[:num_params],
        sums[num_params:].reshape(hessian_dim, hessian_dim),
    )


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal regression model with feature ``weights`` shared by all grades and ascending grade ``thresholds``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        top_grade: int,
        penalty: float = 0.1,
        max_examples: int = MAX_EXAMPLES,
    ) -> "SeverityModel":
        """Fit the model on documents that have a ``grade`` in ``labels``, from 0 (clean) to ``top_grade``.

        At most ``max_examples`` labelled documents are sampled by a hash of their id. A weight is fitted for every
        feature that occurs in more than one of them. The feature matrix stays on the executors. Raises if the fit
        does not converge.

        Labels with a null id or a null or out-of-range grade are ignored. A document with several grades takes the
        highest. If no example has a grade above 0, the model predicts every document as clean.
        """
        valid_labels = labels.select(col("doc_id").cast("long"), "grade").filter(
            col("grade").between(0, top_grade)
        )
        texts = select_id_and_text(docs)
        grades = valid_labels.groupBy("doc_id").agg(
            F.max("grade").cast("int").alias("grade")
        )
        sampled = (
            grades.join(texts, "doc_id", "left_semi")
            .orderBy(xxhash64("doc_id"))
            .limit(max_examples)
        )
        examples = settle(
            texts.join(broadcast(sampled), "doc_id").dropDuplicates(["doc_id"])
        )
        features = _find_recurring_features(examples)
        counts = dict(examples.groupBy("grade").count().collect())
        blocks = _build_training_blocks(examples, features, sorted(counts))
        grade_counts = np.array(
            [counts.get(grade, 0) for grade in range(top_grade + 1)]
        )
        evaluate = partial(_aggregate_derivatives, blocks, len(features))
        weights, thresholds = fit_ordinal(
            evaluate, len(features), grade_counts, penalty
        )
        release_materialized(examples, blocks)
        return cls(features[weights != 0], weights[weights != 0], thresholds)

    def chances(self, text: Column | str) -> Column:
        """Return an array of P(grade > 0), P(grade > 1) and so on, computed over the full text."""
        features = self.features
        weights = self.weights
        thresholds = self.thresholds

        def predict_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in (
                batch[chunk] for batch in batches for chunk in split_by_bytes(batch)
            ):
                yield to_list_array(
                    exceedance_probabilities(
                        _extract_features(texts, features)[0].times(weights), thresholds
                    )
                )

        return arrow_udf(predict_probabilities, "array<double>")(text)


def score_toxicity(
    docs: DataFrame, model: SeverityModel, reject_above: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, the median ``grade``, ``p_toxic`` and ``toxic`` for each document.

    A document is toxic if P(grade > 0) is strictly greater than ``reject_above``. Null or empty text has no features,
    so it scores the same as any text with no weighted features. Long texts are not truncated, and scoring one needs
    about 40 times its size in task memory. Ids are passed through, so they may be null or duplicated. Other columns
    are ignored, and empty input gives empty output. No shuffle is required.
    """
    return (
        select_id_and_text(docs)
        .select("doc_id", model.chances("text").alias("chances"))
        .select(
            "doc_id",
            aggregate("chances", lit(0.0), lambda acc, prob: acc + prob).alias(
                "expected_severity"
            ),
            size(F.filter("chances", lambda prob: prob > 0.5)).alias("grade"),
            col("chances")[0].alias("p_toxic"),
            (col("chances")[0] > reject_above).alias("toxic"),
        )
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, reject_above: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` flags as toxic, leaving the others unchanged."""
    return docs.filter(model.chances(col("text").cast("string"))[0] <= reject_above)
