"""Test the physical plan properties that determine how the queries scale."""

import re

import pytest

from trajkit.operators.split import filter_split, with_split
from trajkit.plans import dataset, evaluation
from trajkit.queries import candidates, datasets, generations, inputs, rewards, training


@pytest.fixture
def plan_of(capsys, cluster_like):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(monkeypatch, cluster_like):
    """Capture the plan of every table written during a dataset build or run evaluation."""
    plans = []

    def with_plan_capture(write):
        def wrapper(df, *args, **kwargs):
            plans.append(df._jdf.queryExecution().explainString(get_formatted_mode(df)))
            return write(df, *args, **kwargs)

        return wrapper

    def get_formatted_mode(df):
        return (
            df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
                "formatted"
            )
        )

    for module in (dataset, evaluation):
        for name in ("materialize", "save_table"):
            monkeypatch.setattr(module, name, with_plan_capture(getattr(module, name)))
    return plans


def test_dataset_build_does_not_shuffle_text_columns(spark, sample_dir, written_plans):
    datasets.dataset_build(spark, sample_dir)
    shuffle_plans = [plan for plan in written_plans if "Exchange" in plan]
    assert len(written_plans) == 4 and len(shuffle_plans) == 1
    assert not re.search(r"prompt#|chosen#|rejected#|content", shuffle_plans[0])


def test_evaluation_filters_before_exploding_tokens_and_avoids_collect_list(
    spark, sample_dir, written_plans
):
    rewards.evaluate_runs(spark, sample_dir)
    (logprobs_plan,) = (plan for plan in written_plans if "eval_logprobs" in plan)
    assert logprobs_plan.index("Join type: LeftSemi") < logprobs_plan.index(
        "posexplode("
    )
    assert not any("collect_list" in plan for plan in written_plans)


def test_loss_curves_push_down_train_phase_filter(spark, sample_dir, plan_of):
    assert "EqualTo(phase,train)" in plan_of(training.loss_curves(spark, sample_dir))


def test_score_filter_is_pushed_down_and_each_json_column_is_parsed_once(
    spark, sample_dir, plan_of
):
    plan = plan_of(inputs.pairs(spark, sample_dir).filter("size(chosen) > 1"))
    assert "GreaterThan(score_delta,0.0)" in plan
    assert (
        plan.count(
            "from_json(ArrayType(ArrayType(StructType(StructField(role,StringType"
        )
        == 3
    )


def test_split_filter_runs_before_json_parsing(spark, sample_dir, plan_of):
    plan = plan_of(filter_split(with_split(inputs.pairs(spark, sample_dir)), "test"))
    assert plan.index("md5(") < plan.index("from_json(")
    assert "Window" not in plan and "Sort" not in plan


@pytest.mark.parametrize(
    ("query", "top"),
    [(generations.repeated_phrases, 20), (candidates.best_of_n_curve, 16)],
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of, query, top):
    assert f"row_number(), {top}, Partial" in plan_of(query(spark, sample_dir))


def test_summaries_prune_reply_column(spark, sample_dir, plan_of):
    for query in (candidates.best_of_n_summary, generations.informal_probability):
        assert "reply" not in plan_of(query(spark, sample_dir))


@pytest.mark.parametrize(
    "query",
    [
        generations.distinct_n,
        generations.memorized_spans,
        rewards.conversation_scores,
        rewards.paired_run_gain,
    ],
)
def test_heavy_queries_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert not [
        node
        for node in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
        if node in plan
    ]
