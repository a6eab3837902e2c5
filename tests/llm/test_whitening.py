"""Tests for whitening, validated against LAPACK and matrices with known singular values."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.helpers import assert_same_rows
from tests.llm.corpus import run_corpus_sql, read_input_rows, with_conflicting_columns
from trajkit.llm import queries, queries_sql, whitening
from trajkit.llm.bidiagonal import bidiagonalise, truncated_svd, squared_singular_values
from trajkit.llm.whitening import Spread, Whitening

INVALID_VECTORS = [
    None,
    [1.0, None, 2.0],
    [float("nan"), 0.0, 0.0],
    [0.0, float("-inf"), 0.0],
]


def table(vectors) -> pa.Table:
    embedding = pa.array(list(vectors), pa.list_(pa.float64()))
    return pa.table(
        {"vec_id": pa.array(range(len(embedding)), pa.int64()), "embedding": embedding}
    )


def make_embeddings_df(spark, vectors, partitions: int = 3):
    return with_conflicting_columns(
        spark.createDataFrame(table(vectors)).repartition(partitions)
    )


def make_matrix_with_singular_values(values, seed: int = 0) -> np.ndarray:
    left, right = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((2, len(values), len(values)))
    )[0]
    return left * values @ right


def assert_valid_decomposition(matrix: np.ndarray) -> None:
    values, vectors = truncated_svd(matrix, len(matrix), 1e-11)
    expected = np.linalg.svd(matrix, compute_uv=False)
    norm = np.linalg.norm(matrix, 2) or 1
    assert values == pytest.approx(expected[expected > 1e-11 * norm], abs=1e-13 * norm)
    assert np.abs(vectors @ vectors.T - np.eye(len(values))).max(initial=0) < 1e-11
    residual = (
        vectors @ (matrix / norm).T @ (matrix / norm)
        - (values[:, None] / norm) ** 2 * vectors
    )
    assert np.abs(residual).max(initial=0) < 1e-12


@pytest.mark.parametrize(
    "matrix",
    [
        np.random.default_rng(0).standard_normal((64, 64)),
        make_matrix_with_singular_values(np.logspace(0, -10, 30)),
        make_matrix_with_singular_values(np.ones(40)),
        make_matrix_with_singular_values(np.repeat([3.0, 2.0, 1.0, 0.0], 8)),
        make_matrix_with_singular_values(1 + 1e-13 * np.arange(20)),
        make_matrix_with_singular_values(1 + 1e-9 * np.arange(20)) * 1e200,
        np.diag(np.abs(np.arange(-10.0, 11)) + 1) + np.eye(21, k=1),
        np.eye(9, k=1),
        np.zeros((4, 4)),
        np.array([[-2.0]]),
    ],
    ids="random graded all-tied ties close huge near-twins zero-diagonal zero one".split(),
)
def test_singular_values_and_vectors(matrix):
    assert_valid_decomposition(matrix)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 7).flatmap(
        lambda size: arrays(np.int8, (size, size), elements=st.integers(-2, 2))
    )
)
def test_svd_of_small_integer_matrices_with_exact_ties_and_zero_pivots(matrix):
    assert_valid_decomposition(matrix.astype(float))


def test_bidiagonalisation_preserves_gram_matrix():
    matrix = np.random.default_rng(1).standard_normal((12, 12))
    diagonal, superdiagonal, right = bidiagonalise(matrix)
    transformed = (np.diag(diagonal) + np.diag(superdiagonal, 1)) @ right.T
    assert transformed.T @ transformed == pytest.approx(matrix.T @ matrix)


def test_product_of_tiny_singular_values_matches_determinant_to_high_relative_accuracy():
    diagonal = np.logspace(0, -20, 11)
    values = squared_singular_values(diagonal, 3 * diagonal[:-1])
    assert values[-1] < 1e-40 and np.prod(values / diagonal**2) == pytest.approx(
        1, rel=1e-13
    )


def test_deep_merge_tree_preserves_low_variance_component_with_large_mean(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "FACTORS_PER_MERGE", 2)
    points = (
        np.random.default_rng(2).standard_normal((500, 4))
        @ make_matrix_with_singular_values([1, 1e-2, 1e-5, 1e-9])
        + 1000
    )
    df = make_embeddings_df(spark, points, partitions=7)
    model = Whitening.fit(df)
    centred = (points - 1000) - (points - 1000).mean(axis=0)
    assert model.deviations == pytest.approx(
        np.linalg.svd(centred / 500**0.5)[1], rel=1e-6, abs=0
    )
    whitened_stats = Spread.of(df, model.whitened("embedding"))
    assert (
        whitened_stats.identity_error() < 1e-6
        and np.abs(whitened_stats.centre).max() < 1e-6
    )


def test_fit_skips_invalid_vectors_and_keeps_duplicate_short_and_tied_ones(spark):
    df = make_embeddings_df(
        spark,
        [
            [1.0],
            [1.0],
            [-1.0, 0, 0],
            [-1.0],
            [0, 1.0],
            [0, 1.0],
            [0, -1.0],
            [0, -1.0],
            [],
            *INVALID_VECTORS,
        ],
    )
    model = Whitening.fit(df)
    assert model.spread.count == 9 and model.explained == pytest.approx([0.5, 0.5])
    whitened = dict(df.select("vec_id", model.whitened("embedding")).collect())
    assert [whitened[vec_id] for vec_id in range(9, 13)] == [None] * 4
    assert np.cov(
        [whitened[vec_id] for vec_id in range(9)], rowvar=False, bias=True
    ) == pytest.approx(np.eye(2))


@pytest.mark.parametrize(
    "vectors",
    [[], INVALID_VECTORS, [[]], [[0.1, 0.7]] * 7],
    ids=["none", "unusable", "empty", "equal"],
)
def test_input_without_variance_has_no_components(spark, tmp_path, vectors):
    assert len(Whitening.fit(make_embeddings_df(spark, vectors)).components) == 0
    pq.write_table(table(vectors), tmp_path / "embeddings.parquet")
    assert queries.embedding_whitening(spark, str(tmp_path)).collect() == []


def test_query_matches_sql_and_covariance_eigendecomposition(spark, sample_dir):
    result = (
        queries.embedding_whitening(spark, sample_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    first_component_rows = result.take(list(range(0, len(result), 32))).select(
        ["vec_id", "n", "deviation"]
    )
    assert_same_rows(
        first_component_rows, run_corpus_sql(queries_sql.GRID_DEVIATIONS, sample_dir)
    )

    input_rows = sorted(
        read_input_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    quantized = np.floor(64 * np.array([row["embedding"] for row in input_rows]))
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.cov(quantized, rowvar=False, bias=True)
    )
    expected = (
        (quantized - quantized.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )[:, :-33:-1]
    whitened = result["whitened"].to_numpy().reshape(len(quantized), 32)
    assert (
        np.abs(whitened * np.sign(whitened[0] * expected[0]) - expected).max() < 1e-10
    )
    assert result["explained"].to_numpy()[:32] == pytest.approx(
        eigenvalues[:-33:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert result["component"].to_pylist()[:32] == list(range(1, 33))
    assert (
        len(result["identity_error"].unique()) == 1
        and result["identity_error"][0].as_py() < 1e-11
    )
