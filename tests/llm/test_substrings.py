from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    random_text,
    tokenize_words,
)
from trajkit.llm import queries, queries_sql, substrings
from trajkit.llm.arrays import unpack
from trajkit.llm.substrings import remove_repeated_passages
from trajkit.operators import skew


def reference_substring_dedup(rows, window):
    """Yield (doc ID, word count, removed word count, remaining words) for each row."""
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        words = tokenize_words(text)
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, text in rows:
        words, removed_positions = tokenize_words(text), set()
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids[tuple(words[start : start + window])] < doc_id
            ):
                removed_positions.update(range(start, start + window))
        yield doc_id, len(words), len(removed_positions), tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def test_query_matches_sql(spark, sample_dir):
    assert_same_rows(
        queries.substring_dedup(spark, sample_dir),
        run_corpus_sql(queries_sql.SUBSTRING_DEDUP, sample_dir),
    )


@pytest.mark.parametrize("window", [1, 9, 50])
def test_edge_case_rows_match_brute_force(spark, cluster_like, monkeypatch, window):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(substrings, "_SAMPLED_SHARE", 0.5)
    passage = random_text(0, 70)
    long_text = random_text(1, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        "a " * 300,
        "a " * 50,
        "a " * 49,
        f"{random_text(2, 60)} {random_text(2, 60)}",
        f"x {long_text} y",
    ]
    texts += [
        f"{random_text(10 + n, n)}\n{' '.join(passage.split()[n % 25 :])}\t{random_text(99 + n, n % 7)}"
        for n in range(60)
    ]
    texts += [random_text(200 + n, 150, vocabulary=2) for n in range(20)]
    rows = [*enumerate(texts, start=-5), (None, passage), (20, texts[25])]
    cleaned = remove_repeated_passages(
        documents(spark, rows), window, bucket_bytes=30_000
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(tokenize_words(row.text)))
        for row in cleaned
    )
    assert actual == Counter(reference_substring_dedup(rows, window))


def test_preserves_whitespace_and_extra_columns(spark):
    docs_df = documents(
        spark, [(1, " a b c "), (2, "x\n\ny a  b c z\tw a b c"), (3, None)]
    )
    docs_df = docs_df.selectExpr("*", "'old' AS n_words")
    first, second, third = (
        remove_repeated_passages(docs_df, window=3).orderBy("doc_id").collect()
    )
    assert (first.text, first.removed_spans, third.text, third.n_words) == (
        " a b c ",
        [],
        None,
        0,
    )
    assert (second.text, second.n_words, second.removed_spans) == (
        "x\n\ny z\tw",
        10,
        [(2, 5), (7, 10)],
    )
    assert [second[name] for name in CONFLICTING_COLUMNS] == ["extra"] * len(
        CONFLICTING_COLUMNS
    )


def test_duplicates_and_boilerplate_do_not_skew_buckets(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_SAMPLED_SHARE", 0.1)
    texts = [
        (
            random_text(0, 120)
            if n % 3
            else f"{random_text(n, 50)} {random_text(1, 40)} {random_text(n + 5000, 50)}"
        )
        for n in range(3000)
    ]
    frequent_ngrams = substrings._build_frequent_ngram_filter(
        documents(spark, enumerate(texts)).select("doc_id", "text"), 8
    )
    batch = pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts})
    packed_buckets = substrings._SuperKmerPartitioner(
        window=50, gram=8, buckets=32
    ).parcels(batch, frequent_ngrams)
    bucket_sizes = [
        len(unpack(strings, np.uint8)) for strings in packed_buckets["strings"]
    ]
    assert len(bucket_sizes) == 32 and max(bucket_sizes) < 1.5 * np.mean(bucket_sizes)


def test_downstream_filter_does_not_evaluate_udf_twice(spark, capsys):
    remove_repeated_passages(
        documents(spark, [(1, "a b"), (2, "a b")]), window=2
    ).filter("text != ''").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
