"""Queries that evaluate runs directly with the pretrained models they reference, and fine-tune those models."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trajkit.models.ready_made import (
    BASE_MODEL,
    TEXT_ENCODER,
    TONE_CLASSIFIER,
    Network,
    SavedNetworks,
)
from trajkit.operators.logs import RUN_PAIR_KEY, get_likelihood_scores
from trajkit.plans.evaluation import select_held_out_pairs, get_requested_runs
from trajkit.plans.finetuning import PREFERENCE, SUPERVISED, fine_tune
from trajkit.plans.inference import (
    Models,
    generate_replies,
    filter_runs_with_models,
    score_with_models,
)
from trajkit.plans.saved_models import (
    CHAT,
    make_chat_loader,
    evaluate_models,
    run_best_of_n,
)
from trajkit.queries import inputs
from trajkit.sources.scratch import new_scratch_path
from trajkit.sources.tables import Tables


def _load_runs_pairs_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, SavedNetworks]:
    tables = Tables(spark, data_dir)
    runs = get_requested_runs(tables, None)
    networks = SavedNetworks.named_by(
        runs, tables["networks"], TONE_CLASSIFIER, TEXT_ENCODER
    )
    return runs, select_held_out_pairs(inputs.pairs(spark, data_dir)), networks


def _run_fine_tuning(spark: SparkSession, data_dir: str, stage: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    out_dir = new_scratch_path(spark, "tuning")
    base_model = Network.required(tables["networks"], CHAT, BASE_MODEL)
    return fine_tune(
        inputs.load_configured_data(spark, data_dir),
        tables["train_configs"],
        base_model,
        out_dir,
        stage,
    ).history


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's implicit, full-trajectory and first-reply test accuracy, or the reason it was not evaluated."""
    return evaluate_models(
        *_load_runs_pairs_and_models(spark, data_dir),
        new_scratch_path(spark, "saved-models")
    )


def best_of_n_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each run's candidate replies to every test prompt, with their reward model score and rank."""
    ranked_candidates = run_best_of_n(
        *_load_runs_pairs_and_models(spark, data_dir),
        new_scratch_path(spark, "best-of-n")
    ).candidates
    return ranked_candidates.select(
        "run_id", "pair_id", "sample_no", "token_ids", "reply", "score", "place"
    )


def neural_reply_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one sample, the best-of-N candidates and eight diversity samples per run and test prompt."""
    runs, test_pairs, networks = _load_runs_pairs_and_models(spark, data_dir)
    out_dir = new_scratch_path(spark, "logs")
    return generate_replies(
        filter_runs_with_models(runs, networks),
        test_pairs,
        make_chat_loader(networks),
        out_dir,
    ).drop("created_at")


def neural_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run inference on the test pairs and logged replies, write all five score logs, and return their union.

    ``value`` is a side's mean token log-probability, a reward model score or the tone classifier's confidence, and
    ``subject`` identifies the side, conversation or label. Encoder rows have ``features`` instead.
    """
    runs, test_pairs, networks = _load_runs_pairs_and_models(spark, data_dir)
    models = Models.saved(networks, TONE_CLASSIFIER, TEXT_ENCODER)
    generations = Tables(spark, data_dir)["generations"]
    logs = score_with_models(
        filter_runs_with_models(runs, networks),
        test_pairs,
        generations,
        models,
        new_scratch_path(spark, "logs"),
    )
    likelihoods = get_likelihood_scores(logs["eval_logprobs"])
    logprob_cols = ["chosen_logprob", "rejected_logprob"]
    dfs_by_log = {
        "eval_logprobs": likelihoods.unpivot(
            list(RUN_PAIR_KEY), logprob_cols, "subject", "value"
        ),
        "pair_scores": logs["pair_scores"].selectExpr(
            *RUN_PAIR_KEY, "subject", "score AS value"
        ),
        "generation_scores": logs["generation_scores"].selectExpr(
            "gen_id", "score AS value"
        ),
        "tone_predictions": logs["tone_predictions"].selectExpr(
            "gen_id", "tone_label AS subject", "score AS value"
        ),
        "text_features": logs["text_features"].drop("feature_id"),
    }
    tagged_dfs = (
        df.select(lit(name).alias("log"), "*") for name, df in dfs_by_log.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def neural_sft_finetune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the base model on each configuration's chosen conversations; return train and held-out loss by step."""
    return _run_fine_tuning(spark, data_dir, SUPERVISED)


def neural_preference_finetune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the base model with each configuration's pairs and loss; return loss and reward accuracy by step."""
    return _run_fine_tuning(spark, data_dir, PREFERENCE)
