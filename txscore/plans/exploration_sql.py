"""DuckDB reference queries for the exploration jobs."""

from txscore.layout import BIN_COUNTS, CODE_COLUMNS, FEATURES
from txscore.plans.shared_sql import (
    AMOUNTS_CTE,
    BIN_INDEX_TEMPLATE,
    FEATURE_VALUES_CTE,
    LABELS_CTE,
    NUMERIC_FEATURES_CTE,
    roc_auc_sql,
    format_each,
    unpivot_sql,
)

CATEGORY_DOMAINS = f"""
SELECT feature, code, (row_number() OVER (PARTITION BY feature ORDER BY code))::INT AS code_index,
       count(*) AS row_count, count(*) / (SELECT count(*) FROM card_transactions) AS share,
       code BETWEEN 0 AND cardinality AS embeddable
FROM {unpivot_sql("card_transactions", CODE_COLUMNS, "app_id")} JOIN embedding_sizes USING (feature)
WHERE code IS NOT NULL
GROUP BY feature, code, cardinality
"""

CATEGORY_DEFAULT_RATES = f"""
WITH {LABELS_CTE}, used AS (FROM labels WHERE dataset = 'train' AND app_id IN (SELECT app_id FROM card_transactions))
SELECT feature, code, count(*) AS applications, sum(flag)::BIGINT AS defaults, avg(flag) AS default_rate,
       avg(flag) / nullif((SELECT avg(flag) FROM used), 0) AS lift
FROM (SELECT DISTINCT * FROM {unpivot_sql("card_transactions", CODE_COLUMNS, "app_id")} WHERE code IS NOT NULL)
JOIN used USING (app_id)
GROUP BY feature, code
"""

BIN_EDGES_FIT = f"""
WITH sizes(feature, bins) AS (VALUES {format_each("{0}", BIN_COUNTS.items())}),
placed AS (
  SELECT feature, code AS edge, row_number() OVER rising AS place, rank() OVER rising - 1 AS rows_below
  FROM {unpivot_sql("card_transactions", BIN_COUNTS, "app_id")} WHERE isfinite(code)
  WINDOW rising AS (PARTITION BY feature ORDER BY code)),
wanted AS (
  SELECT feature, (unnest(range(1, bins)) * n + bins - 1) // bins AS place
  FROM (SELECT feature, count(*) AS n FROM placed GROUP BY feature) JOIN sizes USING (feature))
SELECT feature, (row_number() OVER (PARTITION BY feature ORDER BY edge))::INT AS edge_no, edge, rows_below
FROM (SELECT DISTINCT feature, edge, rows_below FROM placed JOIN wanted USING (feature, place))
"""

FEATURE_AUC_SCREEN = f"""
WITH {FEATURE_VALUES_CTE}, {LABELS_CTE},
scored AS (SELECT feature, value AS score, flag FROM feature_values JOIN labels USING (app_id) WHERE dataset = 'train')
SELECT feature, coalesce(applications, 0) AS applications, coalesce(defaults, 0) AS defaults, roc_auc
FROM (SELECT DISTINCT feature FROM feature_values) LEFT JOIN ({roc_auc_sql("scored", "feature")}) USING (feature)
"""

FEATURE_CORRELATIONS = f"""
WITH {AMOUNTS_CTE}, {NUMERIC_FEATURES_CTE},
named AS (
  FROM (SELECT app_id, COLUMNS(* EXCLUDE (app_id))::DOUBLE FROM numeric_features)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (app_id))))),
sides AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b,
         CASE WHEN b.value IS NOT NULL THEN a.value END AS x, CASE WHEN a.value IS NOT NULL THEN b.value END AS y
  FROM named AS a JOIN named AS b ON a.app_id = b.app_id AND a.feature < b.feature)
SELECT feature_a, feature_b, count(x) AS applications,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM sides GROUP BY feature_a, feature_b
"""

FEATURE_DRIFT = f"""
WITH binned AS (
  SELECT * REPLACE ({format_each(BIN_INDEX_TEMPLATE + " AS {0}", BIN_COUNTS)})
  FROM card_transactions JOIN applications USING (app_id) WHERE dataset IN ('train', 'test')),
counts AS (
  SELECT feature, count(*) FILTER (dataset = 'train') AS a, count(*) FILTER (dataset = 'test') AS b
  FROM {unpivot_sql("binned", FEATURES, "dataset")} GROUP BY feature, code),
shares AS (
  SELECT *, (2 * a + 1) / sum(2 * a + 1) OVER whole AS p, (2 * b + 1) / sum(2 * b + 1) OVER whole AS q
  FROM counts WINDOW whole AS (PARTITION BY feature))
SELECT feature, count(a) AS categories,
       coalesce(sum(a), 0)::BIGINT AS train_rows, coalesce(sum(b), 0)::BIGINT AS test_rows,
       CASE WHEN sum(a) > 0 AND sum(b) > 0 THEN sum((p - q) * ln(p / q)) END AS drift
FROM (SELECT unnest([{format_each("'{0}'", FEATURES)}]) AS feature) LEFT JOIN shares USING (feature)
GROUP BY feature
"""
