"""DuckDB SQL equivalents of the ``features`` queries."""

MAUVE_FRONTIER = """WITH
vectors AS (
    SELECT DISTINCT feature_id, run_id, list_transform(features[1:6], lambda v: v > 0) AS cell FROM text_features
    WHERE len(features) = 32 AND len(list_filter(features, lambda v: isfinite(v))) = 32
        AND len(list_filter(features, lambda v: v <> 0)) > 0),
shares AS (
    SELECT run_id, cell, count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
    FROM vectors GROUP BY run_id, cell),
sides AS (
    SELECT run_id, cell, 0 AS p, share AS q FROM shares WHERE run_id IS NOT NULL
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT run_id) FROM shares WHERE run_id IS NOT NULL)), cell, share, 0
    FROM shares WHERE run_id IS NULL),
cells AS (
    SELECT *, unnest(range(1, 26))::INT AS point_no
    FROM (SELECT run_id, sum(p) AS p, sum(q) AS q FROM sides GROUP BY run_id, cell)
    WHERE EXISTS (SELECT 1 FROM vectors WHERE run_id IS NULL)),
points AS (
    SELECT run_id, point_no,
        exp(-5 * sum(CASE WHEN q > 0 THEN q * ln(q / (w * p + (1 - w) * q)) END)) AS x,
        exp(-5 * sum(CASE WHEN p > 0 THEN p * ln(p / (w * p + (1 - w) * q)) END)) AS y
    FROM (SELECT *, 1e-6 + (point_no - 1) * (1 - 2e-6) / 24 AS w FROM cells) GROUP BY ALL),
strips AS (
    SELECT *, (lag(x, 1, 1) OVER line - x) * (lag(y, 1, 0) OVER line + y) / 2
        + if(point_no = 25, x * (y + 1) / 2, 0) AS area
    FROM points WINDOW line AS (PARTITION BY run_id ORDER BY point_no))
SELECT run_id, point_no, x, y, sum(area) OVER (PARTITION BY run_id) AS mauve FROM strips"""
