"""Evaluate baselines and checkpoints on the test split using their run logs."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from trajkit.functions.numeric import or_zero, ratio
from trajkit.operators import accuracy, best_of_n
from trajkit.operators.logs import (
    RUN_PAIR_KEY,
    get_latest_scores,
    get_likelihood_scores,
)
from trajkit.operators.runs import OK, validate_runs, uses_best_of_n, uses_reward_model
from trajkit.operators.skew import fits_broadcast, join_settings, salted_join
from trajkit.operators.split import (
    DEFAULT_SPLIT,
    TEST,
    SplitRule,
    take_pairs_per_split,
    filter_split,
    with_split,
)
from trajkit.parallel import run_together
from trajkit.sources.scratch import materialize
from trajkit.sources.tables import Tables, save_table

_REWARD_METRICS = {
    "accuracy": "accuracy",
    "mean_delta": "mean_score_delta",
    "num_eval": "num_eval",
}
_SCOPES = ("full", "first")
_REWARD_COLUMNS = {
    f"{scope}_{name}": f"{scope}.{key}"
    for scope in _SCOPES
    for name, key in _REWARD_METRICS.items()
}

METRICS = ("implicit_accuracy", *_REWARD_COLUMNS, "mean_spread")


def unpivot_metrics(results: DataFrame, *keys: str) -> DataFrame:
    """Unpivot the metric columns into rows of ``keys``, ``metric`` and ``value``, dropping null values."""
    return results.unpivot(list(keys), list(METRICS), "metric", "value").filter(
        col("value").isNotNull()
    )


@dataclass(frozen=True)
class Evaluation:
    """Evaluation results. ``runs`` holds each run's options, ``status`` and metrics.

    ``samples`` holds the scored samples, ``picks`` each prompt's best-of-N picks, and ``candidates`` every
    candidate's score.
    """

    runs: DataFrame
    samples: DataFrame
    picks: DataFrame
    candidates: DataFrame

    def metrics(self) -> DataFrame:
        return unpivot_metrics(self.runs, "run_id")

    def save(self, out_dir: str) -> "Evaluation":
        """Write ``runs``, ``metrics``, ``samples``, ``best_of_n`` and ``candidates``, and return the saved results."""
        tables = {
            "runs": self.runs,
            "samples": self.samples,
            "best_of_n": self.picks,
            "candidates": self.candidates,
        }
        writes = (
            partial(save_table, df, f"{out_dir}/{name}") for name, df in tables.items()
        )
        saved = Evaluation(*run_together(self.runs.sparkSession, *writes))
        save_table(saved.metrics(), f"{out_dir}/metrics")
        return saved


def select_held_out_pairs(
    pairs: DataFrame, rule: SplitRule = DEFAULT_SPLIT, max_eval: int | None = None
) -> DataFrame:
    """Materialize the exact test split held out from training, optionally limited to its first ``max_eval`` pairs."""
    split_pairs = (
        with_split(pairs, rule)
        if max_eval is None
        else take_pairs_per_split(pairs, max_eval, rule)
    )
    return materialize(filter_split(split_pairs, TEST).select(*pairs.columns))


@dataclass(frozen=True)
class HeldOutLogs:
    """Run logs filtered to the held-out pairs. All except ``generations`` are reduced and materialized once."""

    likelihoods: DataFrame
    scores: DataFrame
    candidates: DataFrame
    generations: DataFrame

    @classmethod
    def read(cls, logs: Tables, test: DataFrame, run_id: int | None) -> "HeldOutLogs":
        """Read the logs, filtering to the ``test`` pairs before processing any tokens or shuffling any scores."""
        test_ids = test.select("pair_id")
        can_broadcast = fits_broadcast(test_ids, lit(32))

        def read_test_rows(table_name: str, row_id_col: str) -> DataFrame:
            log_df = logs.of_run(table_name, run_id)
            if can_broadcast:
                return log_df.join(broadcast(test_ids), "pair_id", "semi")
            return salted_join(log_df, test_ids, ["pair_id"], [row_id_col], "semi")

        generations = read_test_rows("generations", "gen_id")
        reduced_logs = (
            get_likelihood_scores(read_test_rows("eval_logprobs", "log_id")),
            get_latest_scores(read_test_rows("pair_scores", "score_id")),
            best_of_n.join_candidate_scores(generations, logs["generation_scores"]),
        )
        return cls(
            *run_together(
                logs.spark, *(partial(materialize, df) for df in reduced_logs)
            ),
            generations,
        )

    def figures(self) -> DataFrame:
        """Union the likelihood, score delta and spread metrics per run and pair, filling missing columns with null."""
        deltas = accuracy.full_delta().alias(
            "full_delta"
        ), accuracy.first_turn_delta().alias("first_delta")
        metric_dfs = (
            self.likelihoods.select(
                *RUN_PAIR_KEY, accuracy.prefers_chosen().alias("is_right")
            ),
            self.scores.select(*RUN_PAIR_KEY, *deltas),
            self.candidates.groupBy(*RUN_PAIR_KEY).agg(
                (F.max("score") - F.min("score")).alias("spread")
            ),
        )
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            metric_dfs,
        )


def get_requested_runs(logs: Tables, run_id: int | None) -> DataFrame:
    """Return the given run, or all runs if ``run_id`` is None, with a validation ``status``."""
    runs = validate_runs(logs.of_run("eval_runs", run_id))
    if run_id is not None and runs.isEmpty():
        raise ValueError(f"There is no evaluation run {run_id}.")
    return runs


def with_metrics(
    runs: DataFrame, held_out_logs: HeldOutLogs, reply_flags: DataFrame, keys: list[str]
) -> DataFrame:
    """Add ``implicit_num_eval`` and the metrics, aggregated by ``keys`` over the pairs in ``reply_flags``."""
    first_delta = when(col("has_replies"), col("first_delta"))
    aggregates = (
        held_out_logs.figures()
        .join(reply_flags, "pair_id")
        .groupBy(*keys)
        .agg(
            count("is_right").alias("judged"),
            count_if("is_right").alias("right"),
            struct(*accuracy.delta_metrics(col("full_delta"))).alias("full"),
            struct(*accuracy.delta_metrics(first_delta)).alias("first"),
            avg("spread").alias("mean_spread"),
        )
    )
    is_valid = col("status") == OK
    return runs.join(aggregates, keys, "left").select(
        *runs.columns,
        when(is_valid, or_zero("judged")).alias("implicit_num_eval"),
        when(is_valid, ratio("right", "judged")).alias("implicit_accuracy"),
        *(
            when(is_valid & uses_reward_model(), or_zero(key)).alias(name)
            for name, key in _REWARD_COLUMNS.items()
        ),
        when(is_valid & uses_best_of_n(), col("mean_spread")).alias("mean_spread"),
    )


def evaluate(logs: Tables, test: DataFrame, run_id: int | None = None) -> Evaluation:
    """Evaluate one or all runs on the ``test`` pairs.

    A run with conflicting options is marked invalid in ``status`` and gets null metrics, without failing the
    other runs. Metrics that a run did not request are also null.
    """
    runs = get_requested_runs(logs, run_id)
    held_out_logs = HeldOutLogs.read(logs, test, run_id)
    valid_runs = runs.filter(col("status") == OK)

    def build_scored_samples() -> DataFrame:
        generations = join_settings(
            held_out_logs.generations,
            valid_runs.select("run_id"),
            "run_id",
            "gen_id",
            "semi",
        )
        return best_of_n.join_sample_scores(
            generations,
            logs["generation_scores"],
            held_out_logs.scores,
            best_of_n.extract_human_openings(test),
        )

    best_of_n_runs = valid_runs.filter(uses_best_of_n()).select("run_id")
    scored_samples, candidates = run_together(
        logs.spark,
        build_scored_samples,
        lambda: join_settings(
            held_out_logs.candidates, best_of_n_runs, "run_id", "gen_id", "semi"
        ),
    )
    return Evaluation(
        with_metrics(runs, held_out_logs, accuracy.reply_flags(test), ["run_id"]),
        scored_samples,
        best_of_n.picks(candidates).join(test.select("pair_id", "prompt"), "pair_id"),
        candidates.select(*RUN_PAIR_KEY, "gen_id", "sample_no", "score"),
    )
