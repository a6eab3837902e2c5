"""DuckDB SQL reference implementations of the ``reports`` queries."""


def _header_field(key: str) -> str:
    return f"if(json_type(document, '$.{key}') = 'VARCHAR', document ->> '$.{key}', NULL) AS \"{key}\""


REPORTS = f"""RECURSIVE
documents AS MATERIALIZED (
    SELECT DISTINCT report_id, report_path, written_at, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM eval_reports),
reports AS MATERIALIZED (
    SELECT *, {_header_field("eval_mode")}, {_header_field("model_name")}, {_header_field("profile")}, {_header_field("checkpoint")}
    FROM documents WHERE eval_mode IN ('baseline', 'dpo')),
nodes(report_id, path, node) AS (
    SELECT report_id, []::VARCHAR[], document FROM reports
    UNION ALL
    SELECT report_id, list_append(path, name), child
    FROM (
        SELECT report_id, path, unnest(json_keys(node)) AS name, unnest(json_extract(node, '$.*')) AS child
        FROM nodes WHERE json_type(node) = 'OBJECT')
    WHERE NOT contains(name, '.')),
metrics AS MATERIALIZED (
    SELECT report_id, array_to_string(path, '.') AS metric, try_cast(node::VARCHAR AS DOUBLE) AS metric_value
    FROM nodes WHERE json_type(node) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(metric_value)),
current_reports AS MATERIALIZED (
    SELECT * FROM reports
    QUALIFY row_number() OVER (PARTITION BY report_path ORDER BY written_at DESC, report_id DESC) = 1),
baselines AS (
    SELECT model_name, profile, count(*) AS reports,
        first(report_id ORDER BY written_at DESC, report_id DESC) AS report_id
    FROM current_reports WHERE eval_mode = 'baseline' AND model_name IS NOT NULL AND profile IS NOT NULL
    GROUP BY model_name, profile)"""

REPORT_INGEST = f"""WITH {REPORTS}
SELECT report_id, report_path, eval_mode, model_name, profile, metric, metric_value
FROM reports JOIN metrics USING (report_id)"""

TUNING_GAIN = f"""WITH {REPORTS},
matches AS (
    SELECT tuned.report_id, baselines.report_id AS baseline_report_id
    FROM current_reports AS tuned LEFT JOIN baselines USING (model_name, profile) WHERE eval_mode = 'dpo'),
figures AS (
    SELECT matches.*, metric, metric_value AS tuned, NULL::DOUBLE AS baseline
    FROM matches JOIN metrics USING (report_id)
    UNION ALL
    SELECT matches.*, metric, NULL, metric_value FROM matches JOIN metrics ON metrics.report_id = baseline_report_id)
SELECT report_id, metric, baseline_report_id, max(tuned) AS tuned_value, max(baseline) AS baseline_value,
    max(tuned) - max(baseline) AS gain
FROM figures GROUP BY report_id, metric, baseline_report_id"""

BACKBONE_SCAN = f"""WITH {REPORTS}
SELECT baselines.*,
    max(metric_value) FILTER (metric = 'implicit_reward_accuracy') AS implicit_reward_accuracy,
    max(metric_value) FILTER (metric = 'extra_metrics.diversity.distinct_1') AS distinct_1,
    max(metric_value) FILTER (metric = 'extra_metrics.diversity.distinct_2') AS distinct_2,
    max(metric_value) FILTER (metric = 'extra_metrics.diversity.self_bleu') AS self_bleu,
    max(metric_value) FILTER (metric = 'extra_metrics.mauve.mauve') AS mauve,
    max(metric_value) FILTER (metric = 'extra_metrics.training_overlap.overlap_rate') AS overlap_rate,
    max(metric_value) FILTER (metric = 'extra_metrics.formality.mean_informal_prob') AS mean_informal_prob
FROM baselines LEFT JOIN metrics USING (report_id) GROUP BY ALL"""

CHECKPOINT_TREND = f"""WITH {REPORTS},
numbered AS (
    SELECT report_id, regexp_replace("checkpoint", '/checkpoint-[0-9]+$', '') AS run_folder,
        try_cast(regexp_extract("checkpoint", '[0-9]+$') AS INT) AS step
    FROM reports WHERE eval_mode = 'dpo' AND regexp_matches("checkpoint", '/checkpoint-[0-9]{{1,9}}$')
    QUALIFY row_number() OVER (PARTITION BY run_folder, step ORDER BY written_at DESC, report_id DESC) = 1)
SELECT run_folder, step, metric, metric_value, lag(step) OVER steps AS previous_step,
    metric_value - lag(metric_value) OVER steps AS value_change
FROM numbered JOIN metrics USING (report_id) WINDOW steps AS (PARTITION BY run_folder, metric ORDER BY step)"""
