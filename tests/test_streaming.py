"""Test that each streaming job matches a batch query over the same rows, even when a micro-batch is replayed."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.helpers import assert_same_rows, timestamp_at, write_rows
from trajkit.functions.keys import utc_hour
from trajkit.models import ngram_index
from trajkit.models.ngram_index import NgramIndex
from trajkit.operators import skew
from trajkit.operators.accuracy import running_accuracy
from trajkit.operators.best_of_n import picks, join_candidate_scores
from trajkit.operators.conversations import build_training_corpus
from trajkit.operators.logs import get_latest_scores
from trajkit.operators.overlap import (
    build_ngram_index,
    overlap_counts,
    with_overlap_rate,
)
from trajkit.operators.validation import (
    validate_rows,
    count_outcomes,
    select_invalid_rows,
)
from trajkit.queries import inputs
from trajkit.sources.tables import Tables, stream_table
from trajkit.streaming.logs import (
    StreamingRewardAccuracy,
    StreamingBestOfN,
    StreamingOverlap,
)


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


@pytest.fixture
def replay(spark, tables, tmp_path, out):
    """Run a job on two micro-batches, replaying the first by simulating a failure between its writes and commit."""

    def stage_batch(table_names, batch_id):
        for name in table_names:
            table = pq.read_table(tables.path(name))
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                table.take(list(range(batch_id, table.num_rows, 2))),
                tmp_path / name / f"{batch_id}.parquet",
            )
        return [stream_table(spark, name, str(tmp_path / name)) for name in table_names]

    def run_with_replay(job, *table_names):
        job.start(*stage_batch(table_names, 0)).awaitTermination()
        for commit_file in Path(out, "progress", "commits").iterdir():
            commit_file.unlink()
        restarted_query = job.start(*stage_batch(table_names, 1))
        restarted_query.awaitTermination()
        assert [progress["batchId"] for progress in restarted_query.recentProgress] == [
            0,
            1,
        ]
        return job

    return run_with_replay


def test_streaming_accuracy_matches_batch(spark, tables, replay, out):
    expected_df = running_accuracy(
        get_latest_scores(
            tables["pair_scores"].filter("subject IN ('chosen', 'rejected')")
        )
    )
    assert_same_rows(
        replay(StreamingRewardAccuracy(spark, out), "pair_scores").read(), expected_df
    )


def test_streaming_accuracy_accesses_state_only_for_pairs_in_micro_batch(
    spark, tmp_path, out
):
    def make_scores(pair_ids, subject, score, minute):
        row = {
            "run_id": 1,
            "subject": subject,
            "score": score,
            "scored_at": timestamp_at(minute),
        }
        return [
            row | {"pair_id": pair_id, "score_id": 10_000 * minute + i}
            for i, pair_id in enumerate(pair_ids)
        ]

    job = StreamingRewardAccuracy(spark, out)
    input_dir = tmp_path / "scores"
    initial_scores = make_scores(range(1000), "chosen", 1.0, 0) + make_scores(
        range(900), "rejected", 0.0, 1
    )
    corrections = make_scores(range(10), "rejected", 5.0, 2) + make_scores(
        [3] * 5000, "chosen", None, 3
    )
    for batch_id, rows in enumerate([initial_scores, corrections]):
        write_rows(input_dir / f"{batch_id}.parquet", "pair_scores", rows)
        query = job.start(stream_table(spark, "pair_scores", str(input_dir)))
        query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated) == (
        1000,
        10,
    ) and state.customMetrics["rocksdbGetCount"] <= 30
    assert job.read().collect() == [(1, 899, 101, 890, 890 / 899)]


def test_streaming_best_of_n_matches_batch(spark, tables, replay, out):
    actual_df = replay(
        StreamingBestOfN(spark, out), "generations", "generation_scores"
    ).read()
    expected_df = picks(
        join_candidate_scores(tables["generations"], tables["generation_scores"])
    )
    assert_same_rows(actual_df, expected_df.select(*actual_df.columns))
    assert "RocksDB" in Path(out, "progress", "offsets", "0").read_text()


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0])
def test_streaming_overlap_matches_batch(
    spark, tables, replay, out, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(ngram_index, "NGRAMS_PER_PART", 2000)
    corpus_df = build_training_corpus(inputs.pairs(spark, tables.folder))
    NgramIndex.build(corpus_df, n=5).save(f"{out}/index")
    index = NgramIndex.load(spark, f"{out}/index")
    texts_df = inputs.texts(spark, tables.folder).withColumn(
        "hour_start", utc_hour(col("created_at"))
    )
    expected_df = with_overlap_rate(
        overlap_counts(
            texts_df, build_ngram_index(corpus_df, 5), ["run_id", "hour_start"], 5
        )
    )
    assert_same_rows(
        replay(StreamingOverlap(spark, out, index), "generations").read(), expected_df
    )


def test_small_batch_prunes_index_partitions(spark, out, monkeypatch):
    monkeypatch.setattr(ngram_index, "NGRAMS_PER_PART", 16)
    NgramIndex.build(
        spark.range(64).selectExpr("id AS pair_id", "id || ' words' AS reply"), n=2
    ).save(out)
    index = NgramIndex.load(spark, out)
    required_partition = index.table.filter("ngram = '7 words'").first().part
    for file in Path(out, "table").glob("part=*/*.parquet"):
        if file.parent.name != f"part={required_partition}":
            file.write_text("deliberately not Parquet, as it must stay unopened")
    assert index.overlap(
        spark.createDataFrame([(1, "7 words and more")], ["run_id", "reply"])
    ).first() == (1, 1, 3, 1)


def test_large_batch_filters_index_before_join(spark, out, monkeypatch):
    corpus_df = spark.range(5000).selectExpr("id AS pair_id", "id || ' words' AS reply")
    index_row_counts = []
    NgramIndex.build(corpus_df, n=2).save(out)

    def spy_overlap_counts(texts_df, index_df, *args):
        index_row_counts.append(index_df.count())
        return overlap_counts(texts_df, index_df, *args)

    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 2000)
    monkeypatch.setattr(ngram_index, "overlap_counts", spy_overlap_counts)
    texts_df = corpus_df.filter("pair_id < 200").selectExpr(
        "1 AS run_id", "reply || ' and more' AS reply"
    )
    assert NgramIndex.load(spark, out).overlap(texts_df).first() == (1, 200, 600, 200)
    assert index_row_counts[0] < 500
