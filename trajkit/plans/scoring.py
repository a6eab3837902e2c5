"""Score the test pairs with a pluggable reward model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    struct,
    substring_index,
    when,
)

from trajkit.functions.numeric import is_finite
from trajkit.operators.accuracy import delta_metrics
from trajkit.operators.logs import RUN_PAIR_KEY
from trajkit.operators.relational import latest, explode_columns
from trajkit.operators.runs import (
    filter_accepted_runs,
    cross_join_runs,
    uses_reward_model,
)
from trajkit.operators.scoring import Scorer, build_subject_texts
from trajkit.sources.files import HadoopFileSystem
from trajkit.sources.schemas import SIDES
from trajkit.sources.scratch import materialize
from trajkit.sources.tables import Tables, save_table

SCOPES = ("full", "first_turn")

_SCORE_KEY = [*RUN_PAIR_KEY, "subject"]
_COMPLETED_SCORE_SCHEMA = (
    "run_id bigint, pair_id bigint, subject string, origin string, score double"
)


def _score_delta(scope: str) -> Column:
    in_scope = col("scope") == scope
    chosen, rejected = (
        F.max(when(in_scope & (col("side") == side), col("score"))) for side in SIDES
    )
    return (chosen - rejected).alias(scope)


def _scope_metrics(scope: str) -> Column:
    return struct(
        count_if(isnull(scope)).alias("skipped"), *delta_metrics(col(scope))
    ).alias(scope)


def score_and_measure(test_pairs: DataFrame, scorer: Scorer, out_dir: str) -> DataFrame:
    """Compute the scorer's accuracy on full trajectories ('full') and on first replies ('first_turn').

    The scores per pair, scope and side are written to ``<out_dir>/scores``. ``skipped`` counts the pairs that
    cannot be scored in a scope.
    """
    subject = col("subject")
    scores = scorer.score(build_subject_texts(test_pairs)).select(
        "pair_id",
        when(subject.endswith("_first"), "first_turn").otherwise("full").alias("scope"),
        substring_index(subject, "_", 1).alias("side"),
        "score",
    )
    return (
        save_table(scores, f"{out_dir}/scores")
        .groupBy("pair_id")
        .agg(*map(_score_delta, SCOPES))
        .select(*map(_scope_metrics, SCOPES))
        .select(explode_columns(scope=SCOPES, figures=[col(scope) for scope in SCOPES]))
        .select(
            "scope",
            "figures.num_eval",
            "figures.skipped",
            "figures.accuracy",
            "figures.mean_score_delta",
        )
    )


def backfill_scores(
    logs: Tables, test_pairs: DataFrame, scorer: Scorer, table_dir: str
) -> DataFrame:
    """Backfill a score for each subject of each test pair, for every accepted run with a reward model.

    A run's latest logged score is reused if it is finite ('logged'). The rest are 'computed', once per conversation
    regardless of how many runs need it. New rows are appended to ``table_dir`` and existing rows are left unchanged,
    so the job is idempotent: a rerun or restart only processes what is still missing.
    """
    spark = logs.spark
    HadoopFileSystem(spark).make_folder(table_dir)

    def read_completed() -> DataFrame:
        return spark.read.schema(_COMPLETED_SCORE_SCHEMA).parquet(table_dir)

    texts = materialize(build_subject_texts(test_pairs))
    latest_scores = latest(logs["pair_scores"], _SCORE_KEY, ["scored_at", "score_id"])
    reusable = latest_scores.filter(is_finite(col("score"))).select(
        *_SCORE_KEY, col("score").alias("logged")
    )
    runs = (
        filter_accepted_runs(logs["eval_runs"])
        .filter(uses_reward_model())
        .select("run_id")
    )
    required_keys = cross_join_runs(texts.drop("text"), runs)
    pending = materialize(
        required_keys.join(read_completed(), _SCORE_KEY, "anti").join(
            reusable, _SCORE_KEY, "left"
        )
    )
    is_missing = col("logged").isNull()
    computed = scorer.score(
        texts.join(pending.filter(is_missing), ["pair_id", "subject"], "semi")
    )
    new_rows = pending.join(computed, ["pair_id", "subject"], "left").select(
        *_SCORE_KEY,
        when(is_missing, "computed").otherwise("logged").alias("origin"),
        coalesce("logged", "score").alias("score"),
    )
    new_rows.write.parquet(table_dir, mode="append")
    return read_completed()
