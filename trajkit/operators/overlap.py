"""Measure memorisation as the n-gram overlap between generated text and the training corpus.

N-grams are compared word by word, so the results are exact. Both sides are aggregated before the join to avoid
skew: even a phrase that makes up a third of either side is a single row in the join.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    col,
    count,
    expr,
    get,
    least,
    lit,
    nullif,
    row_number,
    when,
    xxhash64,
)

from trajkit.functions.numeric import or_zero, ratio
from trajkit.functions.text import ngram_count, words
from trajkit.models.ngram_store import NgramStore
from trajkit.operators import skew
from trajkit.operators.diversity import distinct_ratios
from trajkit.operators.ngrams import explode_ngrams, with_words
from trajkit.operators.relational import explode_columns
from trajkit.operators.split import TEST, TRAIN, filter_split
from trajkit.sources.scratch import materialize

NGRAM_SIZE = 8
WHOLE_CORPUS = 0
CORPUS_SIZES = (50, 500, 5000, 50_000, WHOLE_CORPUS)

# N-grams per 64-bit Bloom filter slot. This gives a false positive rate of about 1%.
NGRAMS_PER_SLOT = 4

_SLOT_BYTES = 32

NgramPrefilter = Callable[[DataFrame], DataFrame]


def _disable_broadcast(index: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since the planner badly underestimates n-gram size from the compressed source text."""
    return index.hint("merge")


def build_ngram_index(corpus: DataFrame, n: int = NGRAM_SIZE) -> DataFrame:
    """Return the distinct ``ngram`` values of the corpus replies."""
    return explode_ngrams(with_words(corpus), n).select("ngram").distinct()


def _total_ngram_count(n: int) -> Column:
    return or_zero(F.sum(ngram_count(words("reply"), n)))


def _with_bloom_slot(df: DataFrame, hash_col: Column, slots: int) -> DataFrame:
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(_hash, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    slot = col("_hash").bitwiseAND(2**40 - 1) % slots
    return df.withColumn("_hash", hash_col).withColumns(
        {"_slot": slot, "_bits": expr(bitmask_sql)}
    )


def _with_ngram_bloom_bits(texts: DataFrame, n: int, slots: int) -> DataFrame:
    return _with_bloom_slot(
        explode_ngrams(with_words(texts), n), xxhash64("ngram"), slots
    )


def build_bloom_prefilter(hashes: DataFrame, num_hashes: int) -> NgramPrefilter:
    """Build a shuffle-free transform that nulls ``ngram`` where its hash is definitely not in ``hashes``.

    The Bloom filter is sized for ``num_hashes`` values of ``hash``, capped at the broadcast limit. Beyond the cap
    the false positive rate rises, but there are never false negatives.
    """
    slots = max(
        1,
        min(
            math.ceil(num_hashes / NGRAMS_PER_SLOT),
            skew.MAX_BROADCAST_BYTES // _SLOT_BYTES,
        ),
    )
    bloom_filter = (
        _with_bloom_slot(hashes, col("hash"), slots)
        .groupBy("_slot")
        .agg(bit_or("_bits").alias("_set"))
    )

    def apply_prefilter(df: DataFrame) -> DataFrame:
        joined = _with_bloom_slot(df, xxhash64("ngram"), slots).join(
            broadcast(bloom_filter), "_slot", "left"
        )
        return joined.withColumn(
            "ngram", expr("if((_bits & _set) = _bits, ngram, NULL)")
        ).select(*df.columns)

    return apply_prefilter


def find_candidate_ngrams(
    corpus: DataFrame, texts: DataFrame, rank: Column, n: int = NGRAM_SIZE
) -> DataFrame:
    """Return each corpus ``ngram`` that may occur in ``texts``, with the minimum ``rank`` of the replies containing it.

    A Bloom filter drops non-matching n-grams before the shuffle. It is sized from the n-gram count of ``texts``, so
    the false positive rate does not grow with the input. If it would be too large to broadcast, the texts are
    co-partitioned with the corpus instead and each partition is filtered by its own n-grams, with no false positives.
    """
    slots = max(
        1, math.ceil(texts.select(_total_ngram_count(n)).first()[0] / NGRAMS_PER_SLOT)
    )
    if slots * _SLOT_BYTES > skew.MAX_BROADCAST_BYTES:
        return NgramStore.build(corpus, n, texts, rank).shared_with(texts)
    bloom_filter = (
        _with_ngram_bloom_bits(texts, n, slots)
        .groupBy("_slot")
        .agg(bit_or("_bits").alias("_set"))
    )
    candidates = (
        _with_ngram_bloom_bits(corpus, n, slots)
        .join(broadcast(bloom_filter), "_slot")
        .filter("(_bits & _set) = _bits")
    )
    return candidates.groupBy("ngram").agg(F.min(rank).alias("rank"))


def build_candidate_index(
    corpus: DataFrame, texts: DataFrame, n: int = NGRAM_SIZE
) -> DataFrame:
    """Return the subset of the corpus index (see ``build_ngram_index``) needed to check ``texts``."""
    return find_candidate_ngrams(corpus, texts, lit(0), n).select("ngram")


def _probe_index(
    texts: DataFrame,
    index: DataFrame,
    group_cols: Sequence[str],
    n: int,
    prefilter: NgramPrefilter | None = None,
) -> DataFrame:
    """Count each n-gram per group and left join the counts to the index."""
    ngrams = explode_ngrams(with_words(texts), n)
    counts = (
        (prefilter(ngrams) if prefilter else ngrams)
        .groupBy(*group_cols, "ngram")
        .count()
    )
    return counts.join(_disable_broadcast(index), "ngram", "left")


def overlap_counts(
    texts: DataFrame,
    index: DataFrame,
    group_cols: Sequence[str],
    n: int = NGRAM_SIZE,
    prefilter: NgramPrefilter | None = None,
) -> DataFrame:
    """Compute ``num_texts``, ``generated_ngrams`` (including duplicates) and ``matched_ngrams`` per group.

    ``prefilter`` may null out n-grams that are not in the index, so they are counted without being shuffled.
    """
    ngram_counts = (
        _probe_index(
            texts,
            index.select("ngram", lit(True).alias("known")),
            group_cols,
            n,
            prefilter,
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("generated_ngrams"),
            F.sum(when(col("known"), col("count"))).alias("matched_ngrams"),
        )
    )
    text_counts = texts.groupBy(*group_cols).agg(count("*").alias("num_texts"))
    return text_counts.join(ngram_counts, list(group_cols), "left").fillna(
        0, ["generated_ngrams", "matched_ngrams"]
    )


def with_overlap_rate(counts: DataFrame) -> DataFrame:
    """Add ``overlap_rate``, which is 0 when there are no generated n-grams."""
    return counts.withColumn(
        "overlap_rate", ratio("matched_ngrams", "generated_ngrams")
    )


def corpus_overlap(
    texts: DataFrame, corpus: DataFrame, n: int = NGRAM_SIZE
) -> DataFrame:
    """Compute the fraction of each run's n-grams found in the corpus, along with the corpus size."""
    partial_counts = materialize(
        NgramStore.build(corpus, n, texts).tally(texts, ["run_id"])
    )
    match_counts = partial_counts.groupBy("run_id").agg(
        F.sum("matched_ngrams").alias("matched_ngrams")
    )
    counts = (
        texts.groupBy("run_id")
        .agg(_total_ngram_count(n).alias("generated_ngrams"))
        .join(match_counts, "run_id", "left")
    )
    return with_overlap_rate(counts.fillna(0, ["matched_ngrams"])).select(
        "run_id",
        lit(n).alias("ngram_size"),
        "generated_ngrams",
        "matched_ngrams",
        "overlap_rate",
        corpus.select(count("*")).scalar().alias("training_docs_used"),
        partial_counts.select(or_zero(F.sum("stored_ngrams")))
        .scalar()
        .alias("training_unique_ngrams"),
    )


def overlap_by_size(
    texts: DataFrame,
    ranked_corpus: DataFrame,
    sizes: Sequence[int] = CORPUS_SIZES,
    n: int = NGRAM_SIZE,
) -> DataFrame:
    """Compute the overlap with the first ``max_docs`` replies by ``doc_rank`` for each size; 0 means all replies.

    A single join covers every size because the index stores the rank of the first reply containing each n-gram.
    """
    index = find_candidate_ngrams(ranked_corpus, texts, col("doc_rank"), n)
    first_doc_rank = col("rank")
    is_indexed = [
        first_doc_rank.isNotNull() if size == WHOLE_CORPUS else first_doc_rank <= size
        for size in sizes
    ]
    match_counts = array(
        *(F.sum(when(condition, col("count"))) for condition in is_indexed)
    )
    probed = _probe_index(texts, index, ["run_id"], n)
    run_counts = probed.groupBy("run_id").agg(
        F.sum("count").alias("all"), match_counts.alias("matched")
    )
    counts_by_size = (
        texts.select("run_id")
        .distinct()
        .join(run_counts, "run_id", "left")
        .select(
            "run_id",
            "all",
            explode_columns(
                max_docs=sizes, hits=[get("matched", i) for i in range(len(sizes))]
            ),
        )
    )
    num_docs = ranked_corpus.select(count("*")).scalar()
    counts = counts_by_size.select(
        "run_id",
        "max_docs",
        least(nullif("max_docs", lit(WHOLE_CORPUS)), num_docs).alias(
            "training_docs_used"
        ),
        or_zero("all").alias("generated_ngrams"),
        or_zero("hits").alias("matched_ngrams"),
    )
    return with_overlap_rate(counts)


def find_copied_spans(
    texts: DataFrame, index: DataFrame, n: int = NGRAM_SIZE
) -> DataFrame:
    """Return the maximal spans of each generation whose n-grams are all in the index."""
    positions = explode_ngrams(with_words(texts), n).select("gen_id", "start", "ngram")
    sample = explode_ngrams(with_words(texts.sample(skew.SAMPLED_SHARE, seed=0)), n)
    indexed_ngrams = _disable_broadcast(index.select("ngram"))
    matches = skew.salted_join(
        positions, indexed_ngrams, ["ngram"], ["gen_id", "start"], "semi", sample
    )
    # Gaps and islands: position minus row number is constant across consecutive matches in a text.
    island_id = col("start") - row_number().over(
        Window.partitionBy("gen_id").orderBy("start")
    )
    spans = (
        matches.withColumn("streak", island_id)
        .groupBy("gen_id", "streak")
        .agg(
            (F.min("start") + 1).alias("start_word"),
            (count("*") + (n - 1)).cast("int").alias("span_words"),
        )
    )
    span_text = array_join(F.slice("tokens", col("start_word"), col("span_words")), " ")
    return with_words(spans.join(texts, "gen_id")).select(
        "gen_id", "start_word", "run_id", "span_words", span_text.alias("span_text")
    )


def compute_human_baseline(replies: DataFrame, n: int = NGRAM_SIZE) -> DataFrame:
    """Compute the diversity and training overlap of held-out human replies per source, as a baseline for models."""
    held_out = filter_split(replies, TEST)
    index = build_candidate_index(filter_split(replies, TRAIN), held_out, n)
    overlap = with_overlap_rate(overlap_counts(held_out, index, ["source"], n))
    return overlap.join(distinct_ratios(held_out, ["source"]), "source").select(
        "source", "num_texts", "distinct_1", "distinct_2", "overlap_rate"
    )
