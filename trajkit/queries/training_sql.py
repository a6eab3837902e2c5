"""DuckDB SQL equivalents of the ``training`` queries."""

from trajkit.queries.inputs_sql import FILTERED_PAIRS, as_text, greater, words


def _has_valid_logprobs(tokens: str) -> str:
    finite_tokens = (
        f"list_filter({tokens}, lambda t: isfinite(t.policy_lp) AND isfinite(t.ref_lp))"
    )
    return f"len({tokens}) > 0 AND len({finite_tokens}) = len({tokens})"


def _log_ratio(tokens: str) -> str:
    weight = "if(i > least(len(chosen_tokens), len(rejected_tokens)), coalesce(ld_alpha, 1), 1)"
    return f"list_sum(list_transform({tokens}, lambda t, i: {weight} * (t.policy_lp::DOUBLE - t.ref_lp::DOUBLE)))"


def _loss_ctes(settings_query: str) -> str:
    return f"""
entries AS (SELECT DISTINCT * FROM trainer_logprobs WHERE {_has_valid_logprobs("chosen_tokens")} AND {_has_valid_logprobs("rejected_tokens")}),
ratios AS (
    SELECT *, {_log_ratio("chosen_tokens")} AS chosen_ratio, {_log_ratio("rejected_tokens")} AS rejected_ratio,
        list_avg(list_transform(chosen_tokens, lambda t: t.policy_lp::DOUBLE)) AS chosen_mean
    FROM ({settings_query})),
losses AS (
    SELECT *, beta * chosen_ratio AS chosen_reward, beta * rejected_ratio AS rejected_reward,
        chosen_reward - rejected_reward AS margin,
        CASE loss_type
            WHEN 'sigmoid' THEN CASE WHEN margin < -700 THEN -margin ELSE ln(1 + exp(-margin)) END
            WHEN 'hinge' THEN greatest(0, 1 - margin)
            WHEN 'ipo' THEN pow(
                chosen_ratio / len(chosen_tokens) - rejected_ratio / len(rejected_tokens) - 1 / nullif(2 * beta, 0), 2)
        END AS pair_loss,
        pair_loss - coalesce(rpo_alpha, 0) * chosen_mean AS loss
    FROM ratios)"""


_CONFIGURED_LOSSES = _loss_ctes(
    "SELECT * FROM entries JOIN train_configs USING (config_id)"
)

_SWEEP_LOSSES = _loss_ctes(
    """
    SELECT *, unnest([0.2, 1]::DOUBLE[]) AS ld_alpha FROM (
        SELECT *, unnest([0, 0.1, 1]::DOUBLE[]) AS rpo_alpha FROM (
            SELECT *, unnest([0.05, 0.1, 0.3]::DOUBLE[]) AS beta FROM (
                SELECT *, unnest(['sigmoid', 'hinge', 'ipo']) AS loss_type FROM entries)))"""
)

_REWARD_ACCURACY = f"avg({greater('margin', '1e-9')}::INT) AS reward_accuracy"

_UNIGRAM = f"""{FILTERED_PAIRS},
counts AS (
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest({words(as_text("chosen"))}) AS word FROM kept WHERE split = 'train') GROUP BY ALL
    UNION ALL SELECT '', 0),
model AS MATERIALIZED (
    SELECT word, occurrences, ln((occurrences + 1) / (sum(occurrences) OVER () + count(*) OVER ())) AS logprob
    FROM counts)"""

PREFERENCE_LOSS = f"""WITH {_CONFIGURED_LOSSES}
SELECT entry_id, config_id, chosen_reward, rejected_reward, margin, pair_loss, loss FROM losses"""

LOSS_CURVES = f"""WITH {_CONFIGURED_LOSSES}
SELECT config_id, ceil(step / greatest(logging_steps, 1))::BIGINT * greatest(logging_steps, 1) AS log_step,
    count(*) AS entries, avg(loss) AS mean_loss, avg(chosen_reward) AS mean_chosen_reward,
    avg(rejected_reward) AS mean_rejected_reward, avg(margin) AS mean_margin, {_REWARD_ACCURACY}
FROM losses WHERE phase = 'train' GROUP BY ALL"""

CHECKPOINT_EVAL_LOSS = f"""WITH {_CONFIGURED_LOSSES}
SELECT *, eval_loss - lag(eval_loss) OVER (PARTITION BY config_id ORDER BY step) AS loss_change,
    row_number() OVER (PARTITION BY config_id ORDER BY eval_loss, step) = 1 AS is_best
FROM (
    SELECT config_id, step, count(*) AS entries, avg(loss) AS eval_loss, {_REWARD_ACCURACY}
    FROM losses WHERE phase = 'eval' AND loss IS NOT NULL GROUP BY ALL)"""

LOSS_SETTING_SWEEP = f"""WITH {_SWEEP_LOSSES}
SELECT config_id, loss_type, beta::DECIMAL(3, 2) AS beta, rpo_alpha::DECIMAL(3, 2) AS rpo_alpha,
    ld_alpha::DECIMAL(3, 2) AS ld_alpha, count(*) AS entries, avg(loss) AS mean_loss, avg(margin) AS mean_margin
FROM losses GROUP BY ALL"""

UNIGRAM_LM = f"WITH {_UNIGRAM} SELECT * FROM model"

UNIGRAM_PAIR_LOGPROBS = f"""WITH {_UNIGRAM},
test AS (SELECT * FROM kept WHERE split = 'test'),
sides AS (SELECT pair_id, unnest(['chosen', 'rejected']) AS side, unnest([chosen, rejected]) AS turns FROM test),
scored AS (
    SELECT pair_id, side, coalesce(logprob, (SELECT logprob FROM model WHERE word = '')) AS known
    FROM (SELECT pair_id, side, unnest({words(as_text("turns"))}[1:4096]) AS word FROM sides)
        LEFT JOIN model USING (word))
SELECT pair_id, avg(known) FILTER (side = 'chosen') AS chosen_logprob,
    avg(known) FILTER (side = 'rejected') AS rejected_logprob,
    coalesce(chosen_logprob - rejected_logprob > 1e-9, false) AS prefers_chosen
FROM test LEFT JOIN scored USING (pair_id) GROUP BY pair_id"""
