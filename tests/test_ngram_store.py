"""Test the packed n-gram store against a reference built on Python sets. All replies are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.helpers import collect_shuffle_metrics
from trajkit.models import ngram_packing
from trajkit.models.ngram_packing import NgramPacking
from trajkit.models.ngram_store import NgramStore
from trajkit.operators.overlap import corpus_overlap


def replies(spark, texts):
    table = pa.table(
        {
            "place": pa.array(range(len(texts)), pa.int64()),
            "reply": pa.array(texts, pa.string()),
        }
    )
    return spark.createDataFrame(table).withColumn("run_id", col("place") % 2)


def ngrams(text, n):
    words = (text or "").split()
    return [" ".join(words[start : start + n]) for start in range(len(words) - n + 1)]


@pytest.mark.parametrize(("n", "dictionary_words"), [(1, 0), (8, 2)])
def test_overlap_metrics_and_shared_ngrams_match_python_sets(
    spark, monkeypatch, n, dictionary_words
):
    monkeypatch.setattr(ngram_packing, "DICTIONARY_WORDS", dictionary_words)
    monkeypatch.setattr(ngram_packing, "TEXT_BYTES_PER_PART", 500)
    rng = random.Random(n)
    words = ["a", "b", "漢", "ab", "A", "x" * 70, "\x00"]
    samples = [
        " ".join(rng.choices(words, [20, 9, 6, 1, 1, 1, 1], k=rng.randrange(40)))
        for _ in range(400)
    ]
    corpus = [
        *samples[:300],
        None,
        "",
        "only here",
        "a " * 500,
        "p q\x1cr\N{NO-BREAK SPACE}s t u v w",
    ]
    texts = [
        *samples[280:],
        *samples[280:290],
        None,
        " ",
        "a " * 9,
        "p q r s t u v w z",
    ]
    first_index = {
        ngram: i
        for i, text in reversed(list(enumerate(corpus)))
        for ngram in ngrams(text, n)
    }
    ngrams_by_run = [
        [ngram for text in texts[run::2] for ngram in ngrams(text, n)] for run in (0, 1)
    ]

    metrics_df = corpus_overlap(replies(spark, texts), replies(spark, corpus), n).drop(
        "overlap_rate"
    )
    hits = [
        sum(ngram in first_index for ngram in run_ngrams)
        for run_ngrams in ngrams_by_run
    ]
    expected = [
        (run, n, len(ngrams_by_run[run]), hits[run], len(corpus), len(first_index))
        for run in (0, 1)
    ]
    assert sorted(metrics_df.collect()) == expected
    store = NgramStore.build(
        replies(spark, corpus), n, replies(spark, texts), col("place")
    )
    shared = sorted(
        (ngram, first_index[ngram])
        for ngram in first_index.keys() & {*ngrams_by_run[0], *ngrams_by_run[1]}
    )
    assert sorted(store.shared_with(replies(spark, texts)).collect()) == shared


def test_metrics_are_zero_for_empty_corpus_and_no_ngrams(spark):
    assert corpus_overlap(
        replies(spark, ["too short"]), replies(spark, [])
    ).collect() == [(0, 8, 0, 0, 0, 0, 0)]


def test_shuffle_bytes_stay_below_three_times_text_size_for_unique_ngrams(spark):
    rng = np.random.default_rng(0)
    vocabulary = np.array(
        [rng.bytes(2 + len(str(rank)) // 2).hex()[1:] for rank in range(100_000)]
    )
    texts = [
        " ".join(vocabulary[(100_000 ** rng.random(200)).astype(int) - 1])
        for _ in range(1000)
    ]
    empty_df = replies(spark, [])
    counts_df = NgramStore.build(replies(spark, texts), 8, empty_df).tally(
        empty_df, ["run_id"]
    )
    assert (
        0
        < sum(collect_shuffle_metrics(counts_df, "shuffleBytesWritten"))
        < 3 * sum(map(len, texts))
    )


def test_common_phrase_in_varying_contexts_does_not_skew_partitions(spark):
    texts_df = replies(
        spark, [f"{i} as an assistant I cannot do that {-i}" for i in range(4000)]
    )
    sizes = [
        size
        for _, size in NgramPacking.fit(texts_df, 8)
        .packed(texts_df)
        .groupBy("route")
        .count()
        .collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 1.3 * min(sizes)
