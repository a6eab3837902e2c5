"""Extra metrics suite: diversity, naturalness, memorisation and tone of each run's generations."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    size,
    struct,
    when,
)

from trajkit.functions.json_text import json_object, json_value
from trajkit.operators.bleu import self_bleu
from trajkit.operators.conversations import build_training_corpus
from trajkit.operators.diversity import distinct_ratios, sample_sizes
from trajkit.operators.logs import get_diversity_texts
from trajkit.operators.mauve import DIMENSIONS
from trajkit.operators.overlap import NGRAM_SIZE, corpus_overlap
from trajkit.operators.skew import join_settings
from trajkit.operators.split import DEFAULT_SPLIT, SplitRule
from trajkit.operators.tone import informality
from trajkit.parallel import run_together
from trajkit.plans.naturalness import measure_mauve
from trajkit.sources.files import HadoopFileSystem
from trajkit.sources.reports import write_report_tree
from trajkit.sources.scratch import materialize
from trajkit.sources.tables import Tables, save_table, create_small_dataframe

log = logging.getLogger(__name__)

TONE_CLASSIFIER = "example-org/tone-ranker"

# DDL schema of each report section.
SECTION_SCHEMAS = {
    "diversity": "distinct_1 double, distinct_2 double, self_bleu double, num_prompts long, samples_per_prompt long",
    "mauve": "mauve double, num_generations bigint, num_references bigint",
    "training_overlap": (
        "ngram_size int, overlap_rate double, generated_ngrams bigint, training_docs_used bigint, "
        "training_unique_ngrams bigint"
    ),
    "formality": "mean_informal_prob double, num_texts bigint, classifier string",
}


@dataclass(frozen=True)
class SuiteSettings:
    """Suite options. ``feature_width`` is the required feature vector length; ``classifier`` names the tone model."""

    ngram_size: int = NGRAM_SIZE
    max_training_docs: int | None = None
    feature_width: int = DIMENSIONS
    classifier: str = TONE_CLASSIFIER


DEFAULT_SUITE = SuiteSettings()


def results_as_json() -> Column:
    """Serialize a results row as a JSON object of report sections, omitting skipped sections."""
    diversity = struct(
        "distinct_1", "distinct_2", "self_bleu", "num_prompts", "samples_per_prompt"
    )
    overlap = struct(
        "ngram_size",
        "overlap_rate",
        "generated_ngrams",
        "training_docs_used",
        "training_unique_ngrams",
    )
    formality = struct(
        "mean_informal_prob", col("rated_texts").alias("num_texts"), "classifier"
    )
    return json_object(
        diversity=json_value(diversity),
        mauve=when(
            isnotnull("mauve"),
            json_value(struct("mauve", "num_generations", "num_references")),
        ),
        training_overlap=json_value(overlap),
        formality=when(isnotnull("mean_informal_prob"), json_value(formality)),
        skipped=when(size("skipped") > 0, json_value("skipped")),
    )


def _skip_reasons(missing_tables: dict[str, str]) -> Column:
    """Build a map column from each of a run's null metrics to the reason it was skipped."""
    reasons = {
        "self_bleu": "no prompt has two samples",
        "mauve": "the run or the human replies have no usable feature vectors that vary",
        **{
            metric: f"there is no table {table}"
            for metric, table in missing_tables.items()
        },
    }
    entries = (
        when(isnull(metric), struct(lit(metric), lit(reason)))
        for metric, reason in reasons.items()
    )
    return map_from_entries(array_compact(array(*entries)))


def run_extra_metrics(
    logs: Tables,
    pairs: DataFrame,
    out_dir: str,
    rule: SplitRule = DEFAULT_SPLIT,
    settings: SuiteSettings = DEFAULT_SUITE,
    run_id: int | None = None,
) -> DataFrame:
    """Compute the suite for runs that enable it and have diversity generations, optionally only for ``run_id``.

    Writes and returns the ``results`` table, and writes ``reports/run_<id>/extra_metrics.json``. A metric without
    usable input is skipped with a warning, and the reason is recorded in ``skipped``. Any other failure raises.
    """
    spark = logs.spark
    enabled_runs = (
        logs.of_run("eval_runs", run_id).filter("extra_metrics").select("run_id")
    )
    texts = materialize(
        get_diversity_texts(
            join_settings(logs["generations"], enabled_runs, "run_id", "gen_id", "semi")
        )
    )
    required_tables = {
        "mauve": "text_features",
        "mean_informal_prob": "tone_predictions",
    }
    missing_tables = {
        metric: table
        for metric, table in required_tables.items()
        if not HadoopFileSystem(spark).exists(logs.path(table))
    }

    def compute_naturalness() -> DataFrame:
        if "mauve" in missing_tables:
            return create_small_dataframe(
                spark, [], f"run_id bigint, {SECTION_SCHEMAS['mauve']}"
            )
        features = logs["text_features"]
        run_features = join_settings(
            features, enabled_runs, "run_id", "feature_id", "semi"
        )
        combined_features = features.filter(col("run_id").isNull()).unionByName(
            run_features
        )
        return measure_mauve(combined_features, out_dir, settings.feature_width).drop(
            "human_counts", "model_counts"
        )

    def compute_formality() -> DataFrame:
        if "mean_informal_prob" in missing_tables:
            return create_small_dataframe(
                spark,
                [],
                "run_id bigint, rated_texts bigint, mean_informal_prob double",
            )
        tone_metrics = informality(texts, logs["tone_predictions"])
        return tone_metrics.withColumnRenamed("num_texts", "rated_texts").drop(
            "unrated"
        )

    metric_fns = (
        lambda: sample_sizes(texts, rule.seed),
        lambda: distinct_ratios(texts, ["run_id"]),
        lambda: self_bleu(texts).groupBy("run_id").agg(avg("bleu").alias("self_bleu")),
        lambda: corpus_overlap(
            texts,
            build_training_corpus(pairs, rule, settings.max_training_docs),
            settings.ngram_size,
        ),
        compute_naturalness,
        compute_formality,
    )
    metric_dfs = run_together(
        spark, *(lambda fn=fn: materialize(fn()) for fn in metric_fns)
    )
    results = reduce(lambda left, right: left.join(right, "run_id", "left"), metric_dfs)
    results = results.withColumns(
        {
            "classifier": lit(settings.classifier),
            "skipped": _skip_reasons(missing_tables),
        }
    )
    results = save_table(results, f"{out_dir}/results")

    for metric, reason, num_runs in (
        results.select(explode("skipped")).groupBy("key", "value").count().collect()
    ):
        log.warning("Skipping %s for %d runs: %s.", metric, num_runs, reason)
    report_path = format_string("run_%d/extra_metrics.json", "run_id")
    write_report_tree(
        results.select(
            report_path.alias("report_path"), results_as_json().alias("body")
        ),
        f"{out_dir}/reports",
    )
    return results
