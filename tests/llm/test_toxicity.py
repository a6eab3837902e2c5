"""Tests for toxicity scoring. All 'toxic' words are synthetic."""

import math
import re
from collections import Counter
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, read_input_rows
from trajkit.llm import ordinal, queries
from trajkit.llm.ordinal import SparseMatrix, derivatives, fit_ordinal
from trajkit.llm.toxicity import SeverityModel, drop_toxic, score_toxicity

INSULTS = ["", "snarfy snarfing", "Grobbler, grobbled GROBBLE"]


def make_graded_examples(count):
    rng = np.random.default_rng(0)
    matrix = rng.random((count, 4)) * (rng.random((count, 4)) < 0.5)
    grades = np.searchsorted(
        [0.5, 2.0, 3.0], matrix @ [4.0, -2.0, 0.0, 1.0] + rng.logistic(size=count)
    )
    return SparseMatrix(*np.nonzero(matrix), matrix[matrix != 0], matrix.shape), grades


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


def fit_model(matrix, grades, top_grade):
    objective = partial(
        derivatives, examples=matrix, grades=np.unique(grades, return_inverse=True)[1]
    )
    return fit_ordinal(
        objective,
        matrix.shape[1],
        np.bincount(grades, minlength=top_grade + 1),
        penalty=0.1,
    )


def test_gradient_and_hessian_match_finite_differences():
    examples = make_graded_examples(50)
    params = np.array([1.0, -1.0, 0.3, 2.0, -0.5, 1.0, 1.5])
    _, *analytic = derivatives(params, np.arange(4), *examples)
    perturbed = [
        derivatives(params + step, np.arange(4), *examples)
        for step in np.vstack([np.eye(7), -np.eye(7)]) * 1e-6
    ]
    for values, derivative in zip(zip(*perturbed), analytic):
        assert np.subtract(values[:7], values[7:]) / 2e-6 == pytest.approx(
            derivative, 1e-5, 1e-7
        )


@pytest.mark.parametrize("weights_per_step", [512, 3])
def test_fit_recovers_shared_weights_and_ordered_thresholds(
    monkeypatch, weights_per_step
):
    monkeypatch.setattr(ordinal, "WEIGHTS_PER_STEP", weights_per_step)
    weights, thresholds = fit_model(*make_graded_examples(20_000), top_grade=4)
    assert weights == pytest.approx([4.0, -2.0, 0.0, 1.0], abs=0.15)
    assert thresholds == pytest.approx([0.5, 2.0, 3.0, np.inf], abs=0.1)


@pytest.mark.parametrize(
    "scale", [[0, 1, 3, 4], [1, 2, 3, 4], [0, 0, 4, 4], [2, 2, 2, 2]]
)
def test_grade_without_examples_has_zero_probability(scale):
    matrix, grades = make_graded_examples(2000)
    weights, thresholds = fit_model(matrix, np.array(scale)[grades], top_grade=4)
    exceedance = ordinal.exceedance_probabilities(
        matrix.times(weights), thresholds
    ).mean(axis=0)
    assert -np.diff([1, *exceedance, 0]) == pytest.approx(
        np.bincount(np.array(scale)[grades], minlength=5) / 2000, abs=0.01
    )


def test_fit_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(ordinal, "MAX_PASSES", 3)
    with pytest.raises(ordinal.NotConvergedError):
        fit_model(*make_graded_examples(500), top_grade=3)


def test_scores_match_python_reference_and_tie_is_not_toxic(spark):
    def hash_feature(word, is_stem):
        return int(np.uint64(xxhash.xxh3_64_intdigest(word)).view(np.int64)) ^ -is_stem

    def expected_severity(text):
        words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
        counts = Counter(
            [hash_feature(word, 0) for word in words]
            + [hash_feature(word[:4], 1) for word in words if len(word) >= 4]
        )
        score = sum(
            weights.get(feature, 0) * (n / (len(words) + 50) ** 0.5) ** 0.5
            for feature, n in counts.items()
        )
        return sum(1 / (1 + math.exp(threshold - score)) for threshold in (0, 2))

    weights = dict(
        sorted(
            {
                hash_feature(b"snarfy", 0): 3.0,
                hash_feature(b"grob", 1): 5.0,
                hash_feature(b"two", 0): -1.0,
            }.items()
        )
    )
    model = SeverityModel(
        np.array(list(weights)), np.array(list(weights.values())), np.array([0.0, 2.0])
    )
    texts = [*EDGE_CASE_TEXTS, *INSULTS, f"grob {random_text(0, 300)} Snarfy-snarfy"]
    results = (
        score_toxicity(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.expected_severity for row in results] == pytest.approx(
        list(map(expected_severity, texts))
    )
    assert (results[0].p_toxic, results[0].toxic, results[-1].toxic) == (
        0.5,
        False,
        True,
    )


def test_query_detects_toxic_documents(spark, sample_dir):
    predictions = {
        row.doc_id: row.toxic
        for row in queries.toxicity_severity(spark, sample_dir).collect()
    }
    assert len(predictions) == len(read_input_rows(sample_dir, "documents"))
    assert (
        np.mean(
            [
                predictions[row["doc_id"]] == row["toxic"]
                for row in read_input_rows(sample_dir, "labels")
            ]
        )
        > 0.98
    )


def test_query_has_high_recall_per_grade_on_held_out_labels(
    spark, sample_dir, tmp_path
):
    label_table = pq.read_table(f"{sample_dir}/../sf0.1/labels.parquet")
    is_held_out = label_table["doc_id"].to_numpy() % 4 == 0
    pq.write_table(label_table.filter(~is_held_out), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        f"{sample_dir}/../sf0.1/documents.parquet"
    )
    predictions = (
        queries.toxicity_severity(spark, str(tmp_path))
        .select("doc_id", "grade")
        .toPandas()
    )
    held_out = predictions.merge(label_table.filter(is_held_out).to_pandas())
    recall = (held_out.grade == held_out.toxic).groupby(held_out.toxic).mean()
    assert recall[1] > 0.9 and recall[0] > 0.99


def test_grading_handles_edge_case_rows_and_unseen_suffixes(spark):
    training_rows = [
        (doc_id, f"{random_text(doc_id, 60, 200)} {INSULTS[doc_id % 3]}")
        for doc_id in range(300)
    ]
    edge_case_labels = [
        (None, 2),
        (0, None),
        (3, 7),
        (1, 0),
        (1, 1),
        (999, 2),
        (300, 0),
    ]
    labels_df = labels(
        spark, [(doc_id, doc_id % 3) for doc_id in range(300)] + edge_case_labels
    )
    model = SeverityModel.fit(
        documents(spark, [*training_rows, training_rows[5], (300, None)]),
        labels_df,
        2,
        max_examples=250,
    )

    grade_by_text = {
        text: 0 for text in [*EDGE_CASE_TEXTS, random_text(1, 200_000, 200)]
    }
    grade_by_text |= {
        f"{random_text(1000, 60, 200)} snarfers snarfed": 1,
        f"{random_text(1001, 60, 200)} grobby grobs grobbish": 2,
    }
    docs_df = documents(spark, [*enumerate(grade_by_text), (None, None), (0, None)])
    results = score_toxicity(docs_df, model).orderBy("doc_id").collect()
    assert [row.grade for row in results] == [0, 0, *grade_by_text.values()]
    assert all(
        abs(row.expected_severity - row.grade) < 0.5 and row.toxic == (row.grade > 0)
        for row in results
    )
    filtered_df = drop_toxic(docs_df, model)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs_df.columns,
        len(results) - 2,
    )


@pytest.mark.parametrize("rows", [[], [(1, "nothing to object to")]])
def test_model_without_toxic_examples_flags_nothing(spark, rows):
    docs_df = documents(spark, rows)
    model = SeverityModel.fit(
        docs_df, labels(spark, [(doc_id, 0) for doc_id, _ in rows]), top_grade=2
    )
    assert score_toxicity(docs_df, model).collect() == [
        (doc_id, 0.0, 0, 0.0, False) for doc_id, _ in rows
    ]
