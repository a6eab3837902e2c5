"""Tests for evaluation jobs and their reports. All conversations and scores are synthetic."""

import json
import logging
import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    chat,
    make_df,
    records,
    shard_row,
    run_duckdb_query,
    write_rows,
    write_tables,
)
from trajkit.operators.reports import parse_valid_reports
from trajkit.operators.split import SplitRule
from trajkit.plans.evaluation import evaluate, select_held_out_pairs
from trajkit.plans.extra_metrics import SuiteSettings, run_extra_metrics
from trajkit.plans.reporting import (
    compare_with_baselines,
    export_reports,
    ingest_reports,
)
from trajkit.queries import (
    features,
    generations,
    generations_sql,
    inputs,
    rewards,
    rewards_sql,
)
from trajkit.sources.files import HadoopFileSystem
from trajkit.sources.reports import read_report_tree, write_report_tree
from trajkit.sources.tables import Tables


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory):
    """Logs with one pair, a baseline without a reward model, a checkpoint with all metrics enabled, and a rejected run."""
    run_defaults = {
        "model_name": "org/m",
        "profile": "local",
        "best_of_n": 0,
        "extra_metrics": True,
        "started_at": timestamp_at(0),
    }
    checkpoint_fields = {
        "checkpoint_path": "outputs/größe/final",
        "reward_model": "judge",
        "best_of_n": 2,
    }
    replies = [("sample", "grüße 😀"), ("best_of_n", "worse"), ("best_of_n", "better")]
    replies += [("diversity", "a good one")] * 2
    subject_scores = {"chosen": 2.0, "rejected": 0.5, "chosen_start": 0.25}
    common_fields = {
        "run_id": 2,
        "pair_id": 1,
        "created_at": timestamp_at(0),
        "scored_at": timestamp_at(0),
    }
    tables_dir = write_tables(
        tmp_path_factory.mktemp("logs"),
        shard_rows=[shard_row(1)],
        eval_runs=[
            {**run_defaults, "run_id": 1, "baseline": True},
            {**run_defaults, "run_id": 2, "baseline": False, **checkpoint_fields},
            {**run_defaults, "run_id": 3, "baseline": False},
        ],
        generations=[
            {
                **common_fields,
                "gen_id": gen_id,
                "sample_no": gen_id,
                "kind": kind,
                "reply": reply,
            }
            for gen_id, (kind, reply) in enumerate(replies)
        ],
        generation_scores=[
            {**common_fields, "gen_id": n, "score": n + 1.0} for n in range(3)
        ],
        pair_scores=[
            {**common_fields, "score_id": n, "subject": s, "score": subject_scores[s]}
            for n, s in enumerate(subject_scores)
        ],
    )
    return Tables(spark, tables_dir)


@pytest.fixture(scope="module")
def evaluation(spark, logs, tmp_path_factory):
    return evaluate(logs, inputs.pairs(spark, logs.folder)).save(
        str(tmp_path_factory.mktemp("evaluation"))
    )


def test_long_format_metrics_include_only_those_enabled_per_run(evaluation):
    metrics = {
        (row.run_id, row.metric): row.value for row in evaluation.metrics().collect()
    }
    assert [key for key in metrics if key[0] != 2] == [(1, "implicit_accuracy")]
    assert (
        metrics[2, "full_mean_delta"],
        metrics[2, "first_num_eval"],
        metrics[2, "mean_spread"],
    ) == (1.5, 0, 1)


def test_report_handles_prompt_with_many_candidates(spark, evaluation, out):
    scores_df = spark.range(30_000).selectExpr(
        "2L AS run_id", "1L AS pair_id", "id AS gen_id", "2D + id % 2 AS score"
    )
    large_evaluation = replace(
        evaluation,
        picks=evaluation.picks.withColumn("candidates", lit(30_000)),
        candidates=scores_df,
    )
    export_reports(large_evaluation, out, {2: "huge.json"})
    (sample,) = json.loads(Path(out, "huge.json").read_text("utf-8"))["best_of_n"][
        "samples"
    ]
    assert sample["all_scores"] == [3.0] * 15_000 + [2.0] * 15_000


def test_reports_export_as_nested_json_and_compare_with_baseline(
    spark, evaluation, out
):
    export_reports(evaluation, f"{out}/reports")
    header = {
        "model_name": "org/m",
        "model_override": None,
        "profile": "local",
        "implicit_reward_accuracy": 0.0,
    }
    baseline_json = Path(
        out, "reports/outputs/baseline_org_m/eval_results.json"
    ).read_text("utf-8")
    assert json.loads(baseline_json) == {
        "eval_mode": "baseline",
        **header,
        "checkpoint": None,
        "samples": [],
    }

    checkpoint_json = Path(out, "reports/outputs/größe/eval_results.json").read_text(
        "utf-8"
    )
    sample = {
        "prompt": chat("question 1"),
        "generated": "grüße 😀",
        "chosen_start": "a good answer",
    }
    sample |= {
        "rm_score_generated": 1.0,
        "rm_score_chosen": 0.25,
        "rm_score_delta": 0.75,
    }
    best_of_n_sample = {
        "prompt": chat("question 1"),
        "all_scores": [3.0, 2.0],
        "score_spread": 1.0,
    }
    best_of_n_sample |= {
        "best": {"text": "better", "rm_score": 3.0},
        "worst": {"text": "worse", "rm_score": 2.0},
    }
    assert "grüße 😀" in checkpoint_json
    assert json.loads(checkpoint_json) == {
        "eval_mode": "dpo",
        **header,
        "checkpoint": "outputs/größe/final",
        "rm_first_turn_accuracy": {
            "accuracy": 0.0,
            "mean_score_delta": 0.0,
            "num_eval": 0,
        },
        "rm_full_trajectory_accuracy": {
            "accuracy": 1.0,
            "mean_score_delta": 1.5,
            "num_eval": 1,
        },
        "samples": [sample],
        "best_of_n": {"n": 2, "mean_spread": 1.0, "samples": [best_of_n_sample]},
    }

    comparison_df = compare_with_baselines(
        read_report_tree(spark, f"{out}/reports"), out
    )
    gains = {row.metric: row.gain for row in comparison_df.collect()}
    assert (gains["implicit_reward_accuracy"], gains["best_of_n.n"]) == (0.0, None)


def test_single_run_with_explicit_report_path(spark, logs, out):
    test_df = inputs.pairs(spark, logs.folder)
    export_reports(
        evaluate(logs, test_df, run_id=1), out, {1: "./outputs//x/./100%.json"}
    )
    assert list(Path(out).rglob("[!.]*.json")) == [
        Path(out, "outputs", "x", "100%.json")
    ]
    with pytest.raises(ValueError, match="no evaluation run 9"):
        evaluate(logs, test_df, run_id=9)


def test_max_eval_selects_subset_of_test_split(spark, awkward_dir):
    pairs_df = inputs.pairs(spark, awkward_dir)
    subset_ids, all_ids = (
        {
            row.pair_id
            for row in select_held_out_pairs(pairs_df, max_eval=limit).collect()
        }
        for limit in (4, None)
    )
    assert len(subset_ids) == 4 and subset_ids < all_ids


@pytest.mark.parametrize("utf8_locale", [True, False])
def test_reports_stay_under_root_and_are_fully_overwritten(
    spark, tmp_path, monkeypatch, utf8_locale
):
    monkeypatch.setattr(HadoopFileSystem, "spells_any_name", lambda *_: utf8_locale)
    paths = [
        "../up.json",
        "/abs//x.json",
        "_hidden/.a:b/100%.json",
        "a b+c/[x]*%41%-.json",
        "groß/😀.json",
    ]
    root = tmp_path / "a tree"
    for body in ('{"a long first version": 1}', "{}"):
        write_report_tree(
            spark.createDataFrame(
                [(path, body) for path in paths], ["report_path", "body"]
            ),
            str(root),
        )
    assert list(tmp_path.iterdir()) == [root]
    actual = {
        row.report_path: row.body.strip()
        for row in read_report_tree(spark, str(root)).collect()
    }
    assert actual == dict.fromkeys(paths, "{}")


def saved(spark, bodies):
    file_metadata = {"report_path": "r.json", "written_at": timestamp_at(0)}
    rows = [
        {"report_id": report_id, "body": body, **file_metadata}
        for report_id, body in enumerate(bodies)
    ]
    return make_df(spark, "eval_reports", rows)


def test_invalid_reports_are_quarantined_with_reason(spark, out):
    # Deliberately malformed report bodies.
    reasons = {
        None: "empty",
        " ": "empty",
        '{"a":': "bad_json",
        "[]": "not_object",
        "{}": "foreign",
    }
    reasons["[" * 100_000] = "bad_json"
    assert ingest_reports(saved(spark, reasons), out).isEmpty()
    assert {
        row.body: row.reason for row in spark.read.parquet(f"{out}/set_aside").collect()
    } == reasons


def test_report_parsing_handles_edge_case_numbers_and_keys(spark):
    body = '{"eval_mode": "x", "eval_mode": "dpo", "a": {"old": 1}, "a": {"new": 2}, "": {"\\ud800": -3e0}, "big": 1%s}'
    (report,) = records(parse_valid_reports(saved(spark, [body % ("0" * 5000)])))
    assert dict(report["metrics"]) == {"a.new": 2.0, ".\\ud800": -3.0}


def test_suite_matches_individual_metrics(spark, awkward_dir):
    suite_df = generations.extra_metrics_suite(spark, awkward_dir)
    assert_same_rows(
        suite_df.drop("mauve"),
        run_duckdb_query(generations_sql.EXTRA_METRICS_WITHOUT_MAUVE, awkward_dir),
    )
    mauve_df = features.mauve_score(spark, awkward_dir)
    assert_same_rows(
        suite_df.select("run_id", "mauve").dropna(), mauve_df.select("run_id", "mauve")
    )


def test_full_reports_match_individual_metrics(spark, sample_dir):
    reports_df = rewards.full_report_export(spark, sample_dir)
    mauve_columns = ["mauve", "num_generations", "num_references"]
    assert_same_rows(
        reports_df.drop(*mauve_columns),
        run_duckdb_query(rewards_sql.FULL_REPORTS_WITHOUT_MAUVE, sample_dir),
    )
    reported_rows = set(reports_df.select(mauve_columns).dropna().collect())
    assert reported_rows and reported_rows <= set(
        features.mauve_score(spark, sample_dir).select(mauve_columns).collect()
    )


@pytest.fixture
def bare_logs(spark, logs, tmp_path):
    """Logs with one diversity generation and no feature vectors or tone predictions."""
    (tmp_path / "eval_runs.parquet").write_bytes(
        Path(logs.path("eval_runs")).read_bytes()
    )
    generation = {
        "gen_id": 0,
        "run_id": 2,
        "pair_id": 1,
        "kind": "diversity",
        "reply": "a good one",
    }
    write_rows(tmp_path / "generations.parquet", "generations", [generation])
    return Tables(spark, str(tmp_path))


def test_suite_skips_metrics_with_missing_input_and_reports_reason(
    spark, logs, bare_logs, out, caplog
):
    settings = SuiteSettings(ngram_size=2, max_training_docs=1)
    with caplog.at_level(logging.WARNING):
        run_extra_metrics(
            bare_logs, inputs.pairs(spark, logs.folder), out, SplitRule(0.0), settings
        )
    assert (
        "Skipping mauve" in caplog.text and "Skipping mean_informal_prob" in caplog.text
    )
    report = json.loads(Path(out, "reports/run_2/extra_metrics.json").read_text())
    assert list(report) == ["diversity", "training_overlap", "skipped"]
    assert (
        report["diversity"]["self_bleu"],
        report["training_overlap"]["overlap_rate"],
    ) == (None, 0.5)
    assert report["skipped"] == {
        "self_bleu": "no prompt has two samples",
        "mauve": "there is no table text_features",
        "mean_informal_prob": "there is no table tone_predictions",
    }


def test_failed_task_raises_instead_of_writing_null_metric(spark, logs, bare_logs, out):
    Path(bare_logs.path("tone_predictions")).write_text("deliberately not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_extra_metrics(bare_logs, inputs.pairs(spark, logs.folder), out)
    assert not Path(out, "results").exists()


def test_full_report_with_high_dimensional_features(
    spark, logs, evaluation, tmp_path, out
):
    catalog = Tables(spark, str(shutil.copytree(logs.folder, tmp_path / "wide")))
    vectors = np.random.default_rng(0).normal(size=(20, 768)).tolist() * 2
    rows = [
        {"feature_id": n, "run_id": 2 if n < 20 else None, "features": vector}
        for n, vector in enumerate(vectors)
    ]
    write_rows(Path(catalog.path("text_features")), "text_features", rows)
    settings = SuiteSettings(feature_width=768, classifier="org/tone")
    results = run_extra_metrics(
        catalog, inputs.pairs(spark, logs.folder), f"{out}/extra", settings=settings
    )
    export_reports(evaluation, out, {2: "whole.json"}, extra_metrics=results)
    extra_metrics = json.loads(Path(out, "whole.json").read_text("utf-8"))[
        "extra_metrics"
    ]
    assert extra_metrics["mauve"] == {
        "mauve": pytest.approx(1),
        "num_generations": 20,
        "num_references": 20,
    }
    assert extra_metrics["formality"] == {
        "mean_informal_prob": 0,
        "num_texts": 0,
        "classifier": "org/tone",
    }
    assert (
        extra_metrics["diversity"]["self_bleu"],
        extra_metrics["diversity"]["samples_per_prompt"],
    ) == (100, 2)
