"""DuckDB SQL reference implementations of the ``rewards`` queries."""

from trajkit.queries.generations_sql import (
    EXTRA_METRICS_WITHOUT_MAUVE,
    INFORMAL_PROBABILITY,
    TRAINING_OVERLAP,
)
from trajkit.queries.inputs_sql import (
    CANDIDATES,
    CONFIGURED_PAIRS,
    FILTERED_PAIRS,
    SCORES,
    branch,
    greater,
    share,
    word_scores_subquery,
)


def _delta_metrics(delta: str) -> str:
    return f"""count({delta}) AS num_eval,
    {share(f"count(*) FILTER ({greater(delta, '0')})", f"count({delta})")} AS accuracy,
    coalesce(avg({delta}) FILTER (isfinite({delta})), 0) AS mean_score_delta"""


def _preferred_side(chosen: str, rejected: str) -> str:
    return f"""CASE WHEN coalesce(isnan({chosen}) OR isnan({rejected}), true) THEN 'none'
        WHEN {chosen} > {rejected} THEN 'chosen' WHEN {chosen} < {rejected} THEN 'rejected' ELSE 'tie' END"""


_LIKELIHOODS = f"""
logged_sides AS (
    SELECT run_id, pair_id, pad_token_id,
        unnest(['chosen', 'rejected']) AS side, unnest([chosen_tokens, rejected_tokens]) AS tokens
    FROM (
        SELECT * FROM eval_logprobs
        QUALIFY row_number() OVER (PARTITION BY run_id, pair_id ORDER BY scored_at DESC, log_id DESC) = 1)),
side_means AS (
    SELECT run_id, pair_id, side, coalesce(list_count(used), 0)::INT AS tokens_used, list_avg(used) AS mean_logprob,
        coalesce(len(tokens) > 4096, false) AS truncated
    FROM (
        SELECT *,
            list_transform(tokens[2:4096], lambda t: if(t.token_id <> pad_token_id, t.logprob::DOUBLE, NULL)) AS used
        FROM logged_sides)),
likelihoods AS MATERIALIZED (
    SELECT run_id, pair_id, max(mean_logprob) FILTER (side = 'chosen') AS chosen_logprob,
        max(mean_logprob) FILTER (side = 'rejected') AS rejected_logprob,
        {greater("chosen_logprob", "rejected_logprob")} AS is_right
    FROM side_means GROUP BY run_id, pair_id)"""

_RUNS = """
runs AS (
    SELECT *, coalesce(reward_model, '') <> '' AS judged, coalesce(checkpoint_path, '') <> '' AS tuned,
        CASE WHEN best_of_n > 0 AND NOT judged THEN 'bad_best_of_n' WHEN baseline = tuned THEN 'bad_mode'
            ELSE 'ok' END AS status
    FROM eval_runs)"""

_SUBJECTS = f"""{FILTERED_PAIRS},
subjects AS (
    SELECT * FROM (
        SELECT pair_id, has_replies, unnest(['chosen', 'rejected', 'chosen_first', 'rejected_first']) AS subject,
            unnest([chosen, rejected,
                list_append(prompt, chosen[chosen_at]), list_append(prompt, rejected[rejected_at])]) AS turns
        FROM kept WHERE split = 'test')
    WHERE has_replies OR subject IN ('chosen', 'rejected')),
computed AS {word_scores_subquery("subjects", "pair_id, subject")}"""

_EVALUATED = f"""{FILTERED_PAIRS}, {SCORES}, {CANDIDATES}, {_LIKELIHOODS}, {_RUNS},
test AS (SELECT pair_id, has_replies FROM kept WHERE split = 'test'),
own AS (SELECT run_id, avg(is_right::INT) AS accuracy FROM likelihoods JOIN test USING (pair_id) GROUP BY ALL),
whole AS (SELECT run_id, {_delta_metrics("full_delta")} FROM scores JOIN test USING (pair_id) GROUP BY run_id),
opening AS (
    SELECT run_id, {_delta_metrics("first_delta")} FROM scores JOIN test USING (pair_id)
    WHERE has_replies GROUP BY run_id),
spreads AS (SELECT run_id, avg(score_spread) AS spread FROM picks JOIN test USING (pair_id) GROUP BY ALL),
evaluated AS (
    SELECT run_id, status,
        if(status = 'ok', coalesce(own.accuracy, 0), NULL) AS implicit_accuracy,
        if(status = 'ok' AND judged, coalesce(whole.accuracy, 0), NULL) AS full_accuracy,
        if(status = 'ok' AND judged, coalesce(whole.mean_score_delta, 0), NULL) AS full_mean_delta,
        if(status = 'ok' AND judged, coalesce(whole.num_eval, 0), NULL) AS full_num_eval,
        if(status = 'ok' AND judged, coalesce(opening.accuracy, 0), NULL) AS first_accuracy,
        if(status = 'ok' AND judged, coalesce(opening.mean_score_delta, 0), NULL) AS first_mean_delta,
        if(status = 'ok' AND judged, coalesce(opening.num_eval, 0), NULL) AS first_num_eval,
        if(status = 'ok' AND best_of_n > 0, spread, NULL) AS mean_spread
    FROM runs LEFT JOIN own USING (run_id) LEFT JOIN whole USING (run_id) LEFT JOIN opening USING (run_id)
        LEFT JOIN spreads USING (run_id))"""

EVALUATE_RUNS = f"WITH {_EVALUATED} SELECT * FROM evaluated"

REPORTED_RUNS = f"""WITH {_EVALUATED},
typed AS (
    SELECT *, if(baseline,
        'outputs/baseline_' || coalesce(nullif(model_override, ''), replace(model_name, '/', '_')) || '/',
        regexp_replace(checkpoint_path, '[^/]*$', '')) || 'eval_results.json' AS path
    FROM eval_runs)
SELECT run_id,
    if(path LIKE '/%', '/', '')
        || array_to_string(list_filter(string_split(path, '/'), lambda p: p NOT IN ('', '.')), '/') AS report_path,
    if(baseline, 'baseline', 'dpo') AS eval_mode, model_name, model_override, profile, checkpoint_path,
    implicit_accuracy, first_accuracy, full_accuracy, mean_spread
FROM typed JOIN evaluated USING (run_id) WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY report_path ORDER BY started_at DESC, run_id DESC) = 1"""

REPORT_EXPORT = f"SELECT * EXCLUDE (run_id) FROM ({REPORTED_RUNS})"

FULL_REPORTS_WITHOUT_MAUVE = f"""
SELECT report_path, eval_mode, model_name, implicit_accuracy, first_accuracy, full_accuracy, mean_spread,
    distinct_1, distinct_2, self_bleu, num_prompts, samples_per_prompt, ngram_size, suite.overlap_rate,
    generated_ngrams, training_docs_used, training_unique_ngrams, suite.mean_informal_prob, rated.num_texts,
    if(suite.run_id IS NULL, NULL, 'example-org/tone-ranker') AS classifier
FROM ({REPORTED_RUNS}) AS reported LEFT JOIN ({EXTRA_METRICS_WITHOUT_MAUVE}) AS suite ON suite.run_id = reported.run_id
    LEFT JOIN ({TRAINING_OVERLAP}) AS copied ON copied.run_id = suite.run_id
    LEFT JOIN ({INFORMAL_PROBABILITY}) AS rated ON rated.run_id = suite.run_id
    LEFT JOIN (
        SELECT run_id, first(size ORDER BY md5('42:' || pair_id)) AS samples_per_prompt
        FROM (
            SELECT run_id, pair_id, count(DISTINCT gen_id) AS size
            FROM generations WHERE kind = 'diversity' GROUP BY ALL)
        GROUP BY run_id) AS opening ON opening.run_id = suite.run_id"""

CONFIGURED_EVALUATION = f"""WITH {CONFIGURED_PAIRS}, {SCORES}, {CANDIDATES}, {_LIKELIHOODS}, {_RUNS},
test AS (
    SELECT config_id, pair_id, list_contains(list_transform({branch("chosen")}, lambda t: t.role), 'assistant')
        AND list_contains(list_transform({branch("rejected")}, lambda t: t.role), 'assistant') AS has_replies
    FROM configured WHERE split = 'test'),
requests AS (
    SELECT *, unnest((SELECT list(run_id) FROM runs WHERE status = 'ok')) AS run_id
    FROM (SELECT config_id, count(*) FILTER (split = 'test') AS test_pairs FROM configured GROUP BY ALL)),
own AS (
    SELECT config_id, run_id, count(*) AS num_eval, avg(is_right::INT) AS accuracy
    FROM likelihoods JOIN test USING (pair_id) GROUP BY ALL),
whole AS (SELECT config_id, run_id, {_delta_metrics("full_delta")} FROM scores JOIN test USING (pair_id) GROUP BY 1, 2),
opening AS (
    SELECT config_id, run_id, {_delta_metrics("first_delta")} FROM scores JOIN test USING (pair_id)
    WHERE has_replies GROUP BY 1, 2),
spreads AS (SELECT config_id, run_id, avg(score_spread) AS spread FROM picks JOIN test USING (pair_id) GROUP BY ALL)
SELECT config_id, run_id, test_pairs, coalesce(own.num_eval, 0) AS implicit_num_eval,
    coalesce(own.accuracy, 0) AS implicit_accuracy,
    if(judged, coalesce(whole.accuracy, 0), NULL) AS full_accuracy,
    if(judged, coalesce(whole.mean_score_delta, 0), NULL) AS full_mean_delta,
    if(judged, coalesce(whole.num_eval, 0), NULL) AS full_num_eval,
    if(judged, coalesce(opening.accuracy, 0), NULL) AS first_accuracy,
    if(judged, coalesce(opening.mean_score_delta, 0), NULL) AS first_mean_delta,
    if(judged, coalesce(opening.num_eval, 0), NULL) AS first_num_eval,
    if(best_of_n > 0, spread, NULL) AS mean_spread
FROM requests JOIN runs USING (run_id) LEFT JOIN own USING (config_id, run_id) LEFT JOIN whole USING (config_id, run_id)
    LEFT JOIN opening USING (config_id, run_id) LEFT JOIN spreads USING (config_id, run_id)"""

CONVERSATION_SCORES = f"""WITH {FILTERED_PAIRS},
sides AS (SELECT pair_id, unnest(['chosen', 'rejected']) AS side, unnest([chosen, rejected]) AS turns FROM kept)
SELECT * FROM {word_scores_subquery("sides", "pair_id, side")}"""

SCORE_AND_EVALUATE = f"""WITH {_SUBJECTS},
deltas AS (
    SELECT max(score) FILTER (subject = 'chosen') - max(score) FILTER (subject = 'rejected') AS whole,
        max(score) FILTER (subject = 'chosen_first') - max(score) FILTER (subject = 'rejected_first') AS opening
    FROM computed GROUP BY pair_id)
SELECT scope, num_eval, pairs - num_eval AS skipped, accuracy, mean_score_delta
FROM (
    SELECT 'full' AS scope, count(*) AS pairs, {_delta_metrics("whole")} FROM deltas
    UNION ALL SELECT 'first_turn', count(*), {_delta_metrics("opening")} FROM deltas)"""

SCORING_RESUME = f"""WITH {_SUBJECTS}, {SCORES}, {_RUNS},
needed AS (SELECT *, unnest((SELECT list(run_id) FROM runs WHERE status = 'ok' AND judged)) AS run_id FROM computed)
SELECT run_id, pair_id, subject, if(isfinite(logged.score), 'logged', 'computed') AS origin,
    if(isfinite(logged.score), logged.score, needed.score) AS score
FROM needed LEFT JOIN newest_scores AS logged USING (run_id, pair_id, subject)"""

SEQUENCE_MEAN_LOGPROB = f"WITH {_LIKELIHOODS} SELECT * FROM side_means"

IMPLICIT_REWARD_ACCURACY = f"""WITH {_LIKELIHOODS}
SELECT run_id, count(*) AS num_eval, count(*) FILTER (is_right) AS correct, correct / num_eval AS accuracy
FROM likelihoods GROUP BY run_id"""

REWARD_ACCURACY_FULL = f"WITH {SCORES} SELECT run_id, {_delta_metrics('full_delta')} FROM scores GROUP BY run_id"

REWARD_ACCURACY_FIRST_TURN = f"""WITH {FILTERED_PAIRS}, {SCORES}
SELECT run_id, count(*) FILTER (NOT has_replies) AS skipped,
    count(*) FILTER (has_replies AND delta IS NULL) AS unscored, {_delta_metrics("delta")}
FROM (SELECT run_id, has_replies, if(has_replies, first_delta, NULL) AS delta FROM scores JOIN kept USING (pair_id))
GROUP BY run_id"""

ACCURACY_BY_SLICE = f"""WITH {FILTERED_PAIRS}, {SCORES}
SELECT run_id, dimension, slice_name, count(*) AS num_eval, count(*) FILTER (is_right) AS correct,
    correct / num_eval AS accuracy
FROM (
    SELECT run_id, {greater("chosen_score", "rejected_score")} AS is_right,
        unnest(['source', 'margin', 'depth']) AS dimension,
        unnest([
            source,
            CASE WHEN score_delta > 10 THEN 'high' WHEN score_delta > 2 THEN 'middle' ELSE 'low' END,
            if(len(chosen) > len(prompt) + 1 OR len(rejected) > len(prompt) + 1, 'multi', 'single')]) AS slice_name
    FROM scores JOIN kept USING (pair_id) WHERE chosen_score IS NOT NULL AND rejected_score IS NOT NULL)
GROUP BY run_id, dimension, slice_name"""

SCORER_AGREEMENT = f"""WITH {SCORES}, {_LIKELIHOODS}
SELECT *, pairs / sum(pairs) OVER (PARTITION BY run_id) AS share
FROM (
    SELECT run_id, {_preferred_side("chosen_logprob", "rejected_logprob")} AS implicit_verdict,
        {_preferred_side("chosen_score", "rejected_score")} AS full_verdict,
        {_preferred_side("chosen_first_score", "rejected_first_score")} AS first_verdict, count(*) AS pairs
    FROM likelihoods FULL JOIN scores USING (run_id, pair_id) GROUP BY ALL)"""

PAIRED_RUN_GAIN = f"""WITH {_LIKELIHOODS}, {_RUNS},
matches AS (
    SELECT t.run_id, first(b.run_id ORDER BY b.started_at DESC, b.run_id DESC) AS baseline_run_id
    FROM runs AS t JOIN runs AS b USING (model_name, profile)
    WHERE t.tuned AND NOT t.baseline AND b.baseline AND NOT b.tuned GROUP BY ALL),
shared AS (
    SELECT m.run_id, t.is_right, b.is_right AS was_right
    FROM matches AS m JOIN likelihoods AS t ON t.run_id = m.run_id
        JOIN likelihoods AS b ON b.run_id = m.baseline_run_id AND b.pair_id = t.pair_id)
SELECT run_id, baseline_run_id, count(is_right) AS shared_pairs,
    count(*) FILTER (is_right > was_right) AS pairs_fixed, count(*) FILTER (is_right < was_right) AS pairs_broken,
    avg(is_right::INT - was_right::INT) AS gain
FROM matches LEFT JOIN shared USING (run_id) GROUP BY ALL"""
