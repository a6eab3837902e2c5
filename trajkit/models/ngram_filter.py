"""A compact membership filter over a corpus's n-grams that stores no text and has no false negatives.

It is a blocked Bloom filter (Putze et al., 2007) stored as a table with one row per block. An n-gram's hash
selects one block and one bit in each of the block's eight 64-bit lanes. Building is a ``bit_or`` aggregation and
probing is a join on the block, so the filter scales with the corpus and never has to fit on one machine.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from trajkit.functions.numeric import or_zero, ratio
from trajkit.functions.text import ngram_count
from trajkit.operators.ngrams import explode_ngrams, with_words
from trajkit.operators.overlap import NGRAM_SIZE
from trajkit.sources.tables import load_with_metadata, save_with_metadata

# Four bytes per n-gram, which gives about two false positives per 100,000 probes.
NGRAMS_PER_BLOCK = 16

_LANE_COLUMNS = tuple(f"lane_{lane}" for lane in range(8))
_SCHEMA = ", ".join(f"{name} bigint" for name in ("block", *_LANE_COLUMNS))


def _hash_ngrams(texts: DataFrame, n: int) -> DataFrame:
    return explode_ngrams(with_words(texts), n).withColumn("hash", xxhash64("ngram"))


def _lane_bit_positions() -> dict[str, Column]:
    """Return the bit position of ``hash`` in each lane, rehashing so that it is independent of the block index."""
    bits = xxhash64("hash")
    return {
        name: shiftrightunsigned(bits, 6 * lane).bitwiseAND(63).cast("int")
        for lane, name in enumerate(_LANE_COLUMNS)
    }


@dataclass(frozen=True)
class NgramFilter:
    """A Bloom filter over n-grams of size ``n``. Of its ``block_count`` blocks, ``blocks`` holds the non-empty ones."""

    blocks: DataFrame
    block_count: int
    n: int

    @classmethod
    def build(cls, corpus: DataFrame, n: int = NGRAM_SIZE) -> "NgramFilter":
        total_ngrams = (
            with_words(corpus)
            .select(or_zero(F.sum(ngram_count(col("tokens"), n))))
            .first()[0]
        )
        block_count = max(1, math.ceil(total_ngrams / NGRAMS_PER_BLOCK))
        one = lit(1).cast("long")
        masks = {
            name: call_function("shiftleft", one, position)
            for name, position in _lane_bit_positions().items()
        }
        lanes = (bit_or(mask).alias(name) for name, mask in masks.items())
        return cls(
            _hash_ngrams(corpus, n)
            .groupBy(pmod("hash", block_count).alias("block"))
            .agg(*lanes),
            block_count,
            n,
        )

    def save(self, folder: str) -> None:
        save_with_metadata(
            self.blocks, folder, {"block_count": self.block_count, "n": self.n}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramFilter":
        blocks, metadata = load_with_metadata(spark, folder, _SCHEMA)
        return cls(blocks, **metadata)

    def _probed(self, hashes: DataFrame) -> DataFrame:
        """Probe the filter and add a ``maybe_known`` column. The input should have few or no duplicates of ``hash``."""
        bits_set = sum(
            bit_get(name, position) for name, position in _lane_bit_positions().items()
        )
        joined = hashes.withColumn("block", pmod("hash", self.block_count)).join(
            self.blocks, "block", "left"
        )
        return joined.select(
            *hashes.columns, (bits_set == len(_LANE_COLUMNS)).alias("maybe_known")
        )

    def suspects(self, texts: DataFrame) -> DataFrame:
        """Return the distinct ``hash`` values of the n-grams in ``texts`` that may occur in the corpus."""
        return (
            self._probed(_hash_ngrams(texts, self.n).select("hash").distinct())
            .filter("maybe_known")
            .select("hash")
        )

    def overlap(self, texts: DataFrame) -> DataFrame:
        """Return each run's exact n-gram count and an upper bound on how many of its n-grams occur in the corpus."""
        hits = (
            self._probed(_hash_ngrams(texts, self.n).groupBy("run_id", "hash").count())
            .groupBy("run_id")
            .agg(
                F.sum("count").alias("generated_ngrams"),
                F.sum(when(col("maybe_known"), col("count"))).alias("matched_estimate"),
            )
        )
        counts = (
            texts.select("run_id").distinct().join(hits, "run_id", "left").fillna(0)
        )
        return counts.withColumn(
            "rate_estimate", ratio("matched_estimate", "generated_ngrams")
        )
