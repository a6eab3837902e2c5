"""DuckDB SQL equivalents of the ``candidates`` queries."""

from trajkit.queries.inputs_sql import (
    CANDIDATES,
    FILTERED_PAIRS,
    SCORES,
    word_scores_subquery,
)

SAMPLE_REWARD_DELTAS = f"""WITH {FILTERED_PAIRS}, {SCORES}
SELECT DISTINCT gen_id, run_id, pair_id, coalesce(reply, '') AS generated,
    left(coalesce(chosen[len(prompt) + 1].content, ''), 200) AS chosen_start,
    score AS rm_score_generated, chosen_start_score AS rm_score_chosen, score - chosen_start_score AS rm_score_delta
FROM generations JOIN kept USING (pair_id) LEFT JOIN generation_scores USING (gen_id)
    LEFT JOIN scores USING (run_id, pair_id)
WHERE kind = 'sample'"""

SAMPLE_RESCORE = f"""WITH {FILTERED_PAIRS},
answers AS (
    SELECT gen_id, run_id, pair_id, prompt, unnest([false, true]) AS by_human,
        unnest([reply, left(chosen[len(prompt) + 1].content, 200)]) AS answer
    FROM (SELECT DISTINCT * FROM generations WHERE kind = 'sample') JOIN kept USING (pair_id)),
answered AS (SELECT *, list_append(prompt, {{'role': 'assistant', 'content': answer}}) AS turns FROM answers)
SELECT gen_id, run_id, pair_id, max(score) FILTER (NOT by_human) AS rm_score_generated,
    max(score) FILTER (by_human) AS rm_score_chosen, rm_score_generated - rm_score_chosen AS rm_score_delta
FROM {word_scores_subquery("answered", "gen_id, run_id, pair_id, by_human")} GROUP BY gen_id, run_id, pair_id"""

BEST_OF_N_SELECTION = f"WITH {CANDIDATES} SELECT * FROM picks"

BEST_OF_N_SUMMARY = f"""WITH {CANDIDATES}
SELECT run_id, count(*) AS prompts, min(picks.candidates) AS min_candidates, max(picks.candidates) AS max_candidates,
    avg(score_spread) AS mean_spread, avg(all_scores[1]) AS mean_best
FROM picks GROUP BY ALL"""

BEST_OF_N_CURVE = f"""WITH {CANDIDATES},
drawn AS (SELECT run_id, list(score ORDER BY sample_no, gen_id) AS scores FROM candidates GROUP BY run_id, pair_id)
SELECT run_id, n, count(*) AS prompts, avg(list_max(scores[1:n])) AS mean_best,
    avg(list_max(scores[1:n]) - list_min(scores[1:n])) AS mean_spread
FROM (SELECT *, unnest([1, 2, 4, 8, 16]) AS n FROM drawn) WHERE len(scores) >= n GROUP BY ALL"""

BEST_OF_N_RESCORE = f"""WITH {FILTERED_PAIRS},
answered AS (
    SELECT gen_id, run_id, pair_id, sample_no, list_append(prompt, {{'role': 'assistant', 'content': reply}}) AS turns
    FROM (SELECT DISTINCT * FROM generations WHERE kind = 'best_of_n') JOIN kept USING (pair_id))
SELECT gen_id, run_id, pair_id, score,
    (row_number() OVER (PARTITION BY run_id, pair_id ORDER BY score DESC, sample_no, gen_id))::INT AS place
FROM {word_scores_subquery("answered", "gen_id, run_id, pair_id, sample_no")}"""

REWARD_LENGTH_BIAS = f"""WITH {CANDIDATES}
SELECT run_id, count(*) AS candidates, avg(size) AS mean_length, avg(size) FILTER (place = 1) AS mean_best_length,
    if(count(DISTINCT size) > 1 AND count(DISTINCT score) > 1, corr(size, score), NULL) AS correlation
FROM (SELECT *, length(coalesce(reply, '')) AS size FROM candidates) GROUP BY run_id"""
