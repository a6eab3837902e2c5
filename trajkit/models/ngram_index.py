"""A persisted index of a training corpus's n-grams, so that later overlap checks need not read the shards."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from trajkit.models.ngram_filter import NGRAMS_PER_BLOCK, NgramFilter
from trajkit.operators.ngrams import explode_ngrams, with_words
from trajkit.operators.overlap import NGRAM_SIZE, overlap_counts, build_bloom_prefilter
from trajkit.operators.relational import repartition_by_keys
from trajkit.sources.files import HadoopFileSystem
from trajkit.sources.tables import save_table

NGRAMS_PER_PART = 4_000_000


@dataclass(frozen=True)
class NgramIndex:
    """An index whose ``table`` has one row per distinct ``ngram``, with its ``occurrences``, ``docs`` count and ``part``.

    The table is hash-partitioned by n-gram into directories of about equal size, with ``part`` as the partition column.
    ``sieve`` is the Bloom filter used to prune partitions during a lookup.
    """

    table: DataFrame
    sieve: NgramFilter

    @staticmethod
    def _part(bloom_filter: NgramFilter, ngram_hash: Column) -> Column:
        num_partitions = math.ceil(
            bloom_filter.block_count * NGRAMS_PER_BLOCK / NGRAMS_PER_PART
        )
        return pmod(ngram_hash, lit(num_partitions)).alias("part")

    @classmethod
    def build(cls, corpus: DataFrame, n: int = NGRAM_SIZE) -> "NgramIndex":
        # Partition the replies by pair first, so that counting within each reply does not shuffle n-grams.
        per_reply = (
            explode_ngrams(with_words(repartition_by_keys(corpus, "pair_id")), n)
            .groupBy("pair_id", "ngram")
            .count()
        )
        counts = per_reply.groupBy("ngram").agg(
            F.sum("count").alias("occurrences"), count("*").alias("docs")
        )
        bloom_filter = NgramFilter.build(corpus, n)
        return cls(
            counts.select("*", cls._part(bloom_filter, xxhash64("ngram"))), bloom_filter
        )

    def save(self, folder: str) -> None:
        # Delete the Bloom filter first and write it last, so it is never paired with a table from another run.
        filter_folder = HadoopFileSystem(self.table.sparkSession).vacate(
            f"{folder}/sieve"
        )
        save_table(
            self.table.hint("rebalance", "part"), f"{folder}/table", partition_by="part"
        )
        self.sieve.save(filter_folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramIndex":
        table = spark.read.schema(
            "ngram string, occurrences long, docs long, part long"
        ).parquet(f"{folder}/table")
        return cls(table, NgramFilter.load(spark, f"{folder}/sieve"))

    def overlap(
        self,
        texts: DataFrame,
        group: tuple[str, ...] = ("run_id",),
        candidate_hashes: DataFrame | None = None,
    ) -> DataFrame:
        """Return the exact ``overlap_counts`` of the texts, reading only the partitions that may contain a match.

        Both sides are prefiltered by candidate hash before their n-grams are shuffled and compared exactly.
        ``candidate_hashes``, the result of ``sieve.suspects``, is read more than once, so a caller may pass it cached.
        """
        candidate_hashes = (
            self.sieve.suspects(texts) if candidate_hashes is None else candidate_hashes
        )
        partition_counts = dict(
            candidate_hashes.groupBy(self._part(self.sieve, col("hash")))
            .count()
            .collect()
        )
        prefilter = build_bloom_prefilter(
            candidate_hashes, sum(partition_counts.values())
        )
        corpus_ngrams = prefilter(
            self.table.filter(col("part").isin(list(partition_counts))).select("ngram")
        ).dropna()
        return overlap_counts(texts, corpus_ngrams, group, self.sieve.n, prefilter)
