"""Queries on the diversity, memorisation and tone of generated text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, size

from trajkit.functions import text
from trajkit.models.ngram_filter import NgramFilter
from trajkit.models.ngram_index import NgramIndex
from trajkit.operators import diversity, overlap
from trajkit.operators.bleu import self_bleu
from trajkit.operators.conversations import extract_human_replies, build_training_corpus
from trajkit.operators.split import with_split_rank
from trajkit.operators.tone import informality
from trajkit.plans.extra_metrics import run_extra_metrics
from trajkit.queries import inputs
from trajkit.sources.scratch import new_scratch_path
from trajkit.sources.tables import Tables


def _load_training_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_training_corpus(inputs.pairs(spark, data_dir))


def extra_metrics_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute diversity, memorisation, tone and naturalness metrics for every run that enables the extra suite."""
    out_dir = new_scratch_path(spark, "extra-metrics")
    results = run_extra_metrics(
        Tables(spark, data_dir), inputs.pairs(spark, data_dir), out_dir
    )
    count_columns = ("num_texts", "num_prompts", "min_samples", "max_samples")
    metric_columns = (
        "distinct_1",
        "distinct_2",
        "self_bleu",
        "overlap_rate",
        "mean_informal_prob",
        "mauve",
    )
    return results.select("run_id", *count_columns, *metric_columns)


def distinct_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of distinct unigrams and bigrams in each run's generations."""
    return diversity.compute_distinct_n(inputs.texts(spark, data_dir), ["run_id"])


def approx_distinct_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate n-gram diversity from bounded-size sketches, per run and across all runs."""
    return diversity.sketched_ngram_variety(inputs.texts(spark, data_dir))


def bleu_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each generation for BLEU scoring."""
    tokenized = inputs.texts(spark, data_dir).select(
        "gen_id", text.bleu_tokens("reply").alias("list")
    )
    return tokenized.select(
        "gen_id",
        array_join("list", " ").alias("tokens"),
        size("list").alias("token_count"),
    )


def self_bleu_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentence BLEU of each generation against the other samples for the same prompt."""
    return self_bleu(inputs.texts(spark, data_dir))


def prompt_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure diversity within each prompt's samples to detect mode collapse."""
    return diversity.diversity_per_prompt(inputs.texts(spark, data_dir))


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top 20 repeated 4-grams, ranked by the number of prompts they occur for."""
    return diversity.top_phrases(inputs.texts(spark, data_dir))


def informal_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the informality of each run's generations from the logged tone classifier predictions."""
    return informality(
        inputs.texts(spark, data_dir), inputs.table(spark, data_dir, "tone_predictions")
    )


def train_ngram_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save and return the index of all 8-grams in the training replies."""
    folder = new_scratch_path(spark, "ngram-index")
    NgramIndex.build(_load_training_corpus(spark, data_dir)).save(folder)
    return NgramIndex.load(spark, folder).table.drop("part")


def training_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each run's generated 8-grams that appear verbatim in the training replies."""
    return overlap.corpus_overlap(
        inputs.texts(spark, data_dir), _load_training_corpus(spark, data_dir)
    )


def approx_training_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an upper bound on each run's training overlap from a saved n-gram filter that stores no corpus text."""
    folder = new_scratch_path(spark, "ngram-filter")
    NgramFilter.build(_load_training_corpus(spark, data_dir)).save(folder)
    return NgramFilter.load(spark, folder).overlap(inputs.texts(spark, data_dir))


def memorized_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of each generation that overlap with the training replies."""
    texts = inputs.texts(spark, data_dir)
    return overlap.find_copied_spans(
        texts,
        overlap.build_candidate_index(_load_training_corpus(spark, data_dir), texts),
    )


def overlap_by_corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much memorisation goes undetected when only the first N training replies are indexed."""
    ranked_corpus = with_split_rank(
        _load_training_corpus(spark, data_dir), name="doc_rank"
    )
    return overlap.overlap_by_size(inputs.texts(spark, data_dir), ranked_corpus)


def human_reply_yardstick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the diversity and training overlap of held-out human replies as a baseline for model metrics."""
    return overlap.compute_human_baseline(
        extract_human_replies(inputs.pairs(spark, data_dir))
    )
