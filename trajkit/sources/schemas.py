"""Explicit table schemas. Types are never inferred, so an empty directory or all-null column cannot change them."""

SIDES = ("chosen", "rejected")
TURN_LIST_COLUMNS = ("prompt", *SIDES)

TURNS_SCHEMA = "array<struct<role:string,content:string>>"
SCORED_TOKENS = "array<struct<token_id:int,logprob:float>>"

_LINEAGE_COLUMNS = "pair_id bigint, folder string, file_name string, row_index bigint"
_TRAINING_TOKEN_LOGPROBS = "array<struct<policy_lp:float,ref_lp:float>>"

SHARD_ROWS_SCHEMA = f"{_LINEAGE_COLUMNS}, prompt string, chosen string, rejected string, score_delta double, crawled_at timestamp"
QUARANTINE_SCHEMA = (
    f"{SHARD_ROWS_SCHEMA}, source string, bad_column string, reason string"
)
PAIRS_SCHEMA = f"{_LINEAGE_COLUMNS}, source string, prompt {TURNS_SCHEMA}, chosen {TURNS_SCHEMA}, rejected {TURNS_SCHEMA}, score_delta double"

TABLE_SCHEMAS = {
    "shard_rows": SHARD_ROWS_SCHEMA,
    "train_configs": (
        "config_id bigint, run_name string, folder string, source_filter string, test_split double, "
        "score_delta_threshold double, beta double, loss_type string, rpo_alpha double, ld_alpha double, "
        "logging_steps int"
    ),
    "eval_runs": (
        "run_id bigint, baseline boolean, checkpoint_path string, model_name string, model_override string, "
        "profile string, reward_model string, best_of_n int, extra_metrics boolean, started_at timestamp"
    ),
    "scorer_weights": "word string, weight double",
    "generations": (
        "gen_id bigint, run_id bigint, pair_id bigint, kind string, sample_no int, reply string, created_at timestamp"
    ),
    "generation_scores": "gen_id bigint, score double, scored_at timestamp",
    "pair_scores": "score_id bigint, run_id bigint, pair_id bigint, subject string, score double, scored_at timestamp",
    "eval_logprobs": (
        f"log_id bigint, run_id bigint, pair_id bigint, pad_token_id int, chosen_tokens {SCORED_TOKENS}, "
        f"rejected_tokens {SCORED_TOKENS}, scored_at timestamp"
    ),
    "trainer_logprobs": (
        f"entry_id bigint, config_id bigint, step int, phase string, pair_id bigint, chosen_tokens {_TRAINING_TOKEN_LOGPROBS}, "
        f"rejected_tokens {_TRAINING_TOKEN_LOGPROBS}, logged_at timestamp"
    ),
    "tone_predictions": "gen_id bigint, tone_label string, score double, scored_at timestamp",
    "text_features": "feature_id bigint, run_id bigint, gen_id bigint, pair_id bigint, features array<float>",
    "eval_reports": "report_id bigint, report_path string, body string, written_at timestamp",
    "networks": (
        "network_id bigint, model_path string, kind string, pieces array<string>, decay array<float>, "
        "embedding array<float>, head array<float>, bias array<float>"
    ),
}
