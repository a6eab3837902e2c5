"""DuckDB SQL equivalents of the ``splits`` queries. They compare full conversations rather than hashes."""

from trajkit.queries.inputs_sql import FILTERED_PAIRS, SCORES, greater, share

_LEAKAGE_KEYS = f"""{FILTERED_PAIRS},
families AS MATERIALIZED (
    SELECT pair_id, folder, source, split, to_json([prompt, chosen, rejected])::VARCHAR AS whole,
        if(len(opening) > 0, to_json([prompt])::VARCHAR, whole) AS asked,
        if(len(opening) > 0, to_json([opening])::VARCHAR, whole) AS thread
    FROM (SELECT *, list_filter(prompt, lambda t: t.role IS DISTINCT FROM 'system')[1:1] AS opening FROM kept))"""

_LEAKAGE_MATCHES = f"""{_LEAKAGE_KEYS},
trained AS (SELECT * FROM families WHERE split = 'train'),
kin AS (
    SELECT pair_id, folder, source,
        CASE WHEN whole IN (SELECT whole FROM trained) THEN 'same_pair'
            WHEN asked IN (SELECT asked FROM trained) THEN 'same_prompt'
            WHEN thread IN (SELECT thread FROM trained) THEN 'same_thread' ELSE 'unrelated' END AS kinship
    FROM families WHERE split = 'test')"""

SPLIT_LEAKAGE = f"""WITH {_LEAKAGE_MATCHES}
SELECT folder, source, count(*) AS test_pairs, count(*) FILTER (kinship = 'same_pair') AS same_pair,
    count(*) FILTER (kinship = 'same_prompt') AS same_prompt, count(*) FILTER (kinship = 'same_thread') AS same_thread,
    (same_pair + same_prompt + same_thread) / test_pairs AS leaked_share
FROM kin GROUP BY folder, source"""

ACCURACY_BY_KINSHIP = f"""WITH {_LEAKAGE_MATCHES}, {SCORES}
SELECT run_id, kinship, count(full_delta) AS num_eval,
    {share(f"count(*) FILTER ({greater('full_delta', '0')})", "num_eval")} AS accuracy,
    coalesce(avg(full_delta) FILTER (isfinite(full_delta)), 0) AS mean_score_delta
FROM scores JOIN kin USING (pair_id) GROUP BY run_id, kinship"""

THREAD_SPLIT = f"""WITH {_LEAKAGE_KEYS},
threads AS (
    SELECT thread, count(*) AS pairs, md5('42:' || min(pair_id)) AS lot,
        (SELECT count(*) FROM kept WHERE split = 'test') AS wanted
    FROM families GROUP BY thread),
taken AS (
    SELECT thread FROM threads WHERE pairs <= greatest(1, wanted // 10)
    QUALIFY sum(pairs) OVER (ORDER BY lot) - pairs < wanted)
SELECT pair_id, folder, source, if(thread IN (SELECT thread FROM taken), 'test', 'train') AS split FROM families"""
