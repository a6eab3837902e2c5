"""DuckDB SQL equivalents of the ``datasets`` queries."""

from trajkit.queries.inputs_sql import (
    VALIDATED_ROWS,
    FILTERED_PAIRS,
    OUTCOME_COUNTS,
    REPLIES,
    VALID_PAIRS,
    branch,
    chars,
    greater,
    starts_with,
    explode_turns_query,
)

_TOKENS = ", ".join(
    f"{chars(name)} // 4 AS {name}_tokens" for name in ("prompt", "chosen", "rejected")
)

_FIVE_NUMBER_SUMMARY = """len(sorted) AS pairs, sorted[1] AS min_value, sorted[len(sorted) // 4 + 1] AS p25,
    sorted[len(sorted) // 2 + 1] AS p50, sorted[3 * len(sorted) // 4 + 1] AS p75, sorted[-1] AS max_value,
    list_avg(sorted) AS mean_value"""


def _previews(turns: str) -> str:
    preview_expr = "'[' || coalesce(t.role, '') || '] ' || left(coalesce(t.content, ''), 120) || '...'"
    return f"list_transform({turns}, lambda t: {preview_expr})"


DATASET_BUILD = f"""WITH {FILTERED_PAIRS}
SELECT pair_id, split, row_number() OVER (PARTITION BY split ORDER BY lot) AS split_rank, score_delta,
    len(prompt)::INT AS prompt_turns, len(chosen)::INT AS chosen_turns, len(rejected)::INT AS rejected_turns
FROM kept"""

DATASET_INSPECT = f"""WITH {FILTERED_PAIRS},
lengths AS (
    SELECT split, len(prompt) AS prompt_turns, len(chosen) AS chosen_turns, len(rejected) AS rejected_turns, {_TOKENS}
    FROM kept)
SELECT split, measure, {_FIVE_NUMBER_SUMMARY}
FROM (
    SELECT split, measure, list(amount ORDER BY amount) AS sorted
    FROM (UNPIVOT lengths ON COLUMNS(* EXCLUDE split) INTO NAME measure VALUE amount) GROUP BY ALL)"""

TRAINING_DRY_RUN = f"""WITH {VALID_PAIRS},
loaded AS (
    SELECT config_id, coalesce(test_split, 0.05::DOUBLE) AS test_share, valid.*,
        {greater("score_delta", "coalesce(score_delta_threshold, 0)")} AS passes
    FROM train_configs JOIN valid USING (folder) WHERE starts_with(file_name, coalesce(source_filter, ''))),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY config_id ORDER BY lot)
        <= ceil(count(*) OVER (PARTITION BY config_id) * test_share) AS held_out
    FROM loaded WHERE passes),
splits AS (
    SELECT config_id, count(*) AS passed,
        count(*) FILTER (NOT held_out) AS train, count(*) FILTER (held_out) AS test,
        first(pair_id ORDER BY lot) FILTER (NOT held_out) AS first_train_pair,
        first(pair_id ORDER BY lot) FILTER (held_out) AS first_test_pair,
        first(left(prompt[1].content, 120) ORDER BY lot) FILTER (NOT held_out) AS first_prompt
    FROM ordered GROUP BY ALL)
SELECT config_id,
    CASE WHEN folder NOT IN (SELECT folder FROM shard_rows) THEN 'no_files' WHEN found IS NULL THEN 'no_rows'
        WHEN passed IS NULL THEN 'all_filtered' ELSE 'ok' END AS status,
    coalesce(found, 0) AS loaded, coalesce(passed, 0) AS kept, coalesce(train, 0) AS train_pairs,
    coalesce(test, 0) AS test_pairs, first_train_pair, first_test_pair, first_prompt
FROM train_configs
    LEFT JOIN (SELECT config_id, count(*) AS found FROM loaded GROUP BY ALL) USING (config_id)
    LEFT JOIN splits USING (config_id)"""

SHARD_VALIDATION = f"""WITH {VALIDATED_ROWS}
SELECT pair_id, folder, file_name, row_index, bad_column, reason FROM checked WHERE reason IS NOT NULL"""

PARSE_TURNS = f"""WITH {VALID_PAIRS},
lists AS (
    SELECT pair_id, unnest(['prompt', 'chosen', 'rejected']) AS list_name, unnest([prompt, chosen, rejected]) AS turns
    FROM valid)
{explode_turns_query("lists", "pair_id, list_name")}"""

SHARD_LOAD_STATS = f"""WITH {VALIDATED_ROWS}
SELECT folder, file_name, source, {OUTCOME_COUNTS} FROM checked GROUP BY ALL"""

FIRST_TURN_PAIRS = f"""WITH {FILTERED_PAIRS}
SELECT pair_id, len(prompt)::INT AS prompt_turns,
    (chosen_at - 1)::INT AS chosen_turn_no, (rejected_at - 1)::INT AS rejected_turn_no,
    chosen[chosen_at].content AS chosen_reply, rejected[rejected_at].content AS rejected_reply
FROM kept WHERE has_replies"""

ASSISTANT_TEXTS = f"WITH {REPLIES} SELECT pair_id, split, doc_rank, reply FROM replies"

PREFIX_AUDIT = f"""WITH {VALID_PAIRS},
sides AS (
    SELECT folder, source, prompt, unnest(['chosen', 'rejected']) AS side, unnest([chosen, rejected]) AS turns
    FROM valid),
forms AS (
    SELECT folder, source, side, count(*) AS pairs,
        CASE WHEN to_json(turns) = to_json(prompt) THEN 'equal' WHEN {starts_with("turns", "prompt")} THEN 'extends'
            WHEN {starts_with("prompt", "turns")} THEN 'shorter' ELSE 'differs' END AS form
    FROM sides GROUP BY ALL)
SELECT folder, source, side, form, pairs, pairs / total AS share
FROM forms JOIN (SELECT folder, source, count(*) AS total FROM valid GROUP BY ALL) USING (folder, source)"""

CONTEXT_BUDGET = f"""WITH {FILTERED_PAIRS},
lengths AS (SELECT split, source, {_TOKENS}, unnest([1024, 2048, 4096, 8192]) AS max_length FROM kept)
SELECT split, source, max_length, count(*) AS pairs, count(*) FILTER (prompt_tokens <= max_length) AS prompts_fit,
    count(*) FILTER (chosen_tokens <= max_length AND rejected_tokens <= max_length) AS pairs_fit,
    pairs_fit / pairs AS fit_share,
    sum(greatest(chosen_tokens - max_length, 0) + greatest(rejected_tokens - max_length, 0))::BIGINT AS tokens_cut
FROM lengths GROUP BY split, source, max_length"""

SAMPLE_PREVIEWS = f"""WITH {FILTERED_PAIRS}
SELECT split, (row_number() OVER (PARTITION BY split ORDER BY lot))::INT AS split_rank, pair_id,
    coalesce(array_to_string({_previews("prompt[1:3]")}, chr(10)), '') AS prompt_preview,
    len(prompt[4:])::INT AS more_turns,
    len({branch("chosen")})::INT AS chosen_branch_turns, len({branch("rejected")})::INT AS rejected_branch_turns,
    {_previews(branch("chosen"))}[1] AS chosen_preview, {_previews(branch("rejected"))}[1] AS rejected_preview
FROM kept QUALIFY split_rank <= 2"""

EVAL_SUBSET = f"""WITH {FILTERED_PAIRS}
SELECT pair_id, eval_rank, eval_rank <= 10 AS for_samples, eval_rank <= 30 AS for_diversity,
    NOT has_replies AS first_turn_skipped
FROM (SELECT *, (row_number() OVER (ORDER BY lot))::INT AS eval_rank FROM kept WHERE split = 'test')
WHERE eval_rank <= 500"""

THRESHOLD_SWEEP = f"""WITH {VALID_PAIRS}
SELECT source, threshold, count(*) AS loaded, count(*) FILTER ({greater("score_delta", "threshold")}) AS kept,
    loaded - kept AS dropped, kept / loaded AS kept_share
FROM (SELECT source, score_delta, unnest([0, 1, 2, 5, 10, 25, 50, 100]) AS threshold FROM valid)
GROUP BY source, threshold"""

LENGTH_BIAS_AUDIT = f"""WITH {FILTERED_PAIRS}
SELECT folder, source, count(*) AS pairs,
    count(*) FILTER (gap > 0) AS chosen_longer, count(*) FILTER (gap < 0) AS rejected_longer,
    avg(gap) AS mean_gap, list(gap ORDER BY gap)[count(*) // 2 + 1] AS median_gap
FROM (SELECT folder, source, {chars(branch("chosen"))} - {chars(branch("rejected"))} AS gap FROM kept)
GROUP BY folder, source"""

DATASET_VERSION_PROFILE = f"""WITH {FILTERED_PAIRS},
measured AS (
    SELECT folder, source, unnest(['prompt_tokens', 'chosen_tokens', 'rejected_tokens', 'score_delta']) AS measure,
        unnest([prompt_tokens, chosen_tokens, rejected_tokens, score_delta]) AS amount
    FROM (SELECT folder, source, score_delta, {_TOKENS} FROM kept)),
grains AS (
    SELECT 'source' AS grain, folder, source, measure, amount FROM measured
    UNION ALL SELECT 'folder', folder, '*', measure, amount FROM measured
    UNION ALL SELECT 'all', '*', '*', measure, amount FROM measured)
SELECT grain, folder, source, measure, {_FIVE_NUMBER_SUMMARY}
FROM (
    SELECT grain, folder, source, measure, list(amount ORDER BY amount) AS sorted
    FROM grains WHERE isfinite(amount) GROUP BY ALL)"""

SORTED_TOKEN_LENGTHS = f"""WITH {FILTERED_PAIRS}
SELECT source, measure, list(amount ORDER BY amount) AS sorted
FROM (UNPIVOT (SELECT source, {_TOKENS} FROM kept) ON COLUMNS(* EXCLUDE source) INTO NAME measure VALUE amount)
GROUP BY ALL"""
