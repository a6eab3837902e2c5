"""Streaming metrics over evaluation logs. Each job takes its input streams from ``stream_table``.

Late data is always accepted, so the jobs have no watermark and their state grows with the log. State is stored in
RocksDB.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from trajkit.functions.keys import utc_hour
from trajkit.functions.numeric import ratio
from trajkit.models.ngram_index import NgramIndex
from trajkit.operators.best_of_n import join_candidate_scores, candidate_sort_key
from trajkit.operators.logs import RUN_PAIR_KEY, get_diversity_texts
from trajkit.operators.overlap import with_overlap_rate
from trajkit.sources.keyed_table import KeyedTable
from trajkit.sources.scratch import cached
from trajkit.streaming.runner import start, state_on_disk, create_counter_table
from trajkit.streaming.verdicts import COUNT_COLUMNS, compute_count_deltas


class StreamingRewardAccuracy:
    """Track reward accuracy per run. A pair's chosen and rejected scores may arrive separately and be corrected later.

    The streaming state holds the latest scores for each pair. Each micro-batch looks up only its own pairs and
    updates the counts by the difference between their new and previous contributions.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self._counts = create_counter_table(
            spark, f"{out_dir}/accuracy", {"run_id": "bigint"}, COUNT_COLUMNS
        )
        self._out_dir = out_dir

    def start(
        self, pair_scores: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        with state_on_disk(pair_scores.sparkSession):
            return start(
                compute_count_deltas(pair_scores).writeStream.foreachBatch(
                    self._counts.merge
                ),
                self._out_dir,
                trigger_interval,
            )

    def read(self) -> DataFrame:
        return self._counts.read().withColumn("accuracy", ratio("correct", "num_eval"))


class StreamingBestOfN:
    """Track the best reply so far for each prompt. A score may arrive any time before or after its generation."""

    def __init__(self, spark: SparkSession, out_dir: str):
        schema = (
            "run_id bigint, pair_id bigint, candidates bigint, lowest double, "
            "best struct<behind:double,sample_no:int,gen_id:bigint,score:double,reply:string>"
        )
        self._best = KeyedTable(
            spark, f"{out_dir}/best_replies", schema, RUN_PAIR_KEY, self._combine
        )
        self._out_dir = out_dir

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy(*RUN_PAIR_KEY).agg(
            F.sum("candidates").alias("candidates"),
            F.min("lowest").alias("lowest"),
            F.min("best").alias("best"),
        )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        self._best.merge(batch_df, batch_id)

    def start(
        self,
        generations: DataFrame,
        generation_scores: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        scored_candidates = join_candidate_scores(
            generations, generation_scores
        ).select(
            *RUN_PAIR_KEY,
            lit(1).alias("candidates"),
            col("score").alias("lowest"),
            candidate_sort_key("reply").alias("best"),
        )
        with state_on_disk(generations.sparkSession):
            return start(
                scored_candidates.writeStream.foreachBatch(self._take),
                self._out_dir,
                trigger_interval,
            )

    def read(self) -> DataFrame:
        best_columns = (
            col("best")[name].alias(f"best_{name}")
            for name in ("gen_id", "reply", "score")
        )
        spread = col("best.score") - col("lowest")
        return self._best.read().select(
            *RUN_PAIR_KEY, "candidates", *best_columns, spread.alias("score_spread")
        )


class StreamingOverlap:
    """Track memorisation per run and UTC hour, as n-gram overlap with a saved index of the training corpus."""

    _KEYS = {"run_id": "bigint", "hour_start": "timestamp"}
    _COUNTS = ("num_texts", "generated_ngrams", "matched_ngrams")

    def __init__(self, spark: SparkSession, out_dir: str, index: NgramIndex):
        self._counts = create_counter_table(
            spark, f"{out_dir}/hourly_overlap", self._KEYS, self._COUNTS
        )
        self._out_dir = out_dir
        self._index = index

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as texts, cached(
            self._index.sieve.suspects(texts)
        ) as candidates:
            self._counts.merge(
                self._index.overlap(texts, tuple(self._KEYS), candidates), batch_id
            )

    def start(
        self, generations: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        hour = utc_hour(col("created_at")).alias("hour_start")
        texts = get_diversity_texts(generations).select("run_id", hour, "reply")
        with state_on_disk(generations.sparkSession):
            return start(
                texts.writeStream.foreachBatch(self._take),
                self._out_dir,
                trigger_interval,
            )

    def read(self) -> DataFrame:
        return with_overlap_rate(self._counts.read())
