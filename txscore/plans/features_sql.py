"""DuckDB reference queries for the feature jobs."""

from txscore.layout import CARDINALITIES
from txscore.plans.shared_sql import (
    AMOUNTS_CTE,
    CATEGORICAL_FEATURES_CTE,
    PIVOT_CELLS_CTE,
    FEATURE_VALUES_CTE,
    NUMERIC_FEATURES_CTE,
    PIVOTED_CODES,
    categorical_statistics_sql,
    format_each,
    numeric_statistics_sql,
)

_OPERATION_KIND_CODES = range(1, CARDINALITIES["operation_kind"] + 1)
_CURRENCY_CODES = range(1, CARDINALITIES["currency"] + 1)

FEATURE_TABLE_BUILD = f"""
WITH {FEATURE_VALUES_CTE}
SELECT app_id, feature, value,
       list_position((SELECT column_names FROM column_lists WHERE list_name = 'good_cols'), feature) AS list_position,
       product
FROM feature_values LEFT JOIN applications USING (app_id)
WHERE list_position IS NOT NULL OR contains(feature, 'rub')
"""

FEATURE_TABLE_REFRESH = f"""
WITH {AMOUNTS_CTE}, {NUMERIC_FEATURES_CTE}, {CATEGORICAL_FEATURES_CTE},
outcomes AS (
  SELECT app_id,
         CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS outcome
  FROM (SELECT app_id, floor(file_no / 5) = max(floor(file_no / 5)) OVER () AS is_new FROM card_transactions)
  GROUP BY app_id)
SELECT app_id, outcome, amnt_count, amnt_mean, amnt_median, amnt_std, amnt_rub_sum, mcc_nunique, mcc_most_pop
FROM outcomes JOIN numeric_features USING (app_id) JOIN categorical_features USING (app_id)
"""

FEATURE_TABLE_BACKFILL = f"""
WITH {AMOUNTS_CTE},
filled AS (
  SELECT app_id, mcc_category, count(*) AS count, avg(amnt) AS mean, quantile_cont(amnt, 0.9) AS p90,
         list_avg(list(amnt ORDER BY amnt DESC)[1:3]) AS top3
  FROM amounts WHERE amnt IS NOT NULL GROUP BY ALL),
modes AS (SELECT *, most_pop AS mode FROM {categorical_statistics_sql("amounts", "app_id, mcc_category", "amnt")}),
grid AS (
  SELECT app_id, unnest(generate_series(1, {CARDINALITIES["mcc_category"]}))::INT AS mcc_category
  FROM (SELECT DISTINCT app_id FROM amounts))
SELECT app_id, mcc_category AS code, {format_each("coalesce({0}, 0) AS amnt_{0}", ["count", "mean", "p90", "mode", "top3"])}
FROM grid LEFT JOIN filled USING (app_id, mcc_category) LEFT JOIN modes USING (app_id, mcc_category)
"""

_ROBUST_PIVOT_COLUMNS = ", ".join(
    f"coalesce(max({name}) FILTER (operation_kind = {kind}), 0) AS {name}_operation_kind_{kind}"
    for name in ("iqr", "mad", "winsorised")
    for kind in range(1, CARDINALITIES["operation_kind"] + 1)
)

AMOUNT_PIVOT_ROBUST = f"""
WITH {AMOUNTS_CTE},
quantiles AS (
  SELECT app_id, operation_kind, quantile_cont(amnt_rub, [0.1, 0.25, 0.5, 0.75, 0.9]) AS q FROM amounts GROUP BY ALL),
cells AS (
  SELECT app_id, operation_kind, max(q[4] - q[2]) AS iqr, median(abs(amnt_rub - q[3])) AS mad,
         avg(least(greatest(amnt_rub, q[1]), q[5])) AS winsorised
  FROM amounts JOIN quantiles USING (app_id, operation_kind) WHERE amnt_rub IS NOT NULL GROUP BY ALL)
SELECT app_id, {_ROBUST_PIVOT_COLUMNS}
FROM (SELECT DISTINCT app_id FROM amounts) LEFT JOIN cells USING (app_id) GROUP BY app_id
"""

NUMERIC_PROFILE = (
    f"WITH {AMOUNTS_CTE}, {NUMERIC_FEATURES_CTE} SELECT * FROM numeric_features"
)

_LEGACY_COLUMNS_TEMPLATE = """
count({0}) AS {0}_count, median({0}) AS {0}_zero_count, stddev_samp({0}) AS {0}_median,
nullif(count(*) FILTER (amnt = 0), 0)::DOUBLE AS {0}_std, median({0}) / count({0}) AS {0}_zero_share"""

NUMERIC_PROFILE_LEGACY_LABELS = f"""
WITH {AMOUNTS_CTE} SELECT app_id, {format_each(_LEGACY_COLUMNS_TEMPLATE, ["amnt", "amnt_rub"])} FROM amounts GROUP BY app_id
"""

CATEGORICAL_PROFILE = (
    f"WITH {CATEGORICAL_FEATURES_CTE} SELECT * FROM categorical_features"
)

_OPERATION_KIND_PIVOT_COLUMNS = ", ".join(
    f"coalesce({name}(amnt) FILTER (operation_kind = {kind}), 0) AS {name}_operation_kind_{kind}"
    for name in ("sum", "max", "median")
    for kind in _OPERATION_KIND_CODES
)

AMOUNT_PIVOT_CUSTOM = f"WITH {AMOUNTS_CTE} SELECT app_id, {_OPERATION_KIND_PIVOT_COLUMNS} FROM amounts GROUP BY app_id"

_WIDE_PIVOT_COLUMNS = ", ".join(
    f"coalesce({name}s['{column}_{code}'], 0) AS {name}_{column}_{code}"
    for column in PIVOTED_CODES
    for name in ("count", "mean")
    for code in range(1, CARDINALITIES[column] + 1)
)

AMOUNT_PIVOT_WIDE = f"""
WITH {AMOUNTS_CTE}, {PIVOT_CELLS_CTE},
by_name AS (
  SELECT app_id, {format_each("map(list(feature || '_' || code), list(amnt_{0})) AS {0}s", ["count", "mean"])}
  FROM cells GROUP BY app_id)
SELECT app_id, {_WIDE_PIVOT_COLUMNS} FROM (SELECT DISTINCT app_id FROM amounts) LEFT JOIN by_name USING (app_id)
"""

AMOUNT_CELLS_LONG = f"WITH {AMOUNTS_CTE}, {PIVOT_CELLS_CTE} SELECT * FROM cells"

_CURRENCY_IN_FILE_TEMPLATE = (
    "CASE WHEN bool_or(bool_or(currency = {0})) OVER (PARTITION BY file_no) THEN "
)

PER_FILE_FEATURE_UNION = f"""
WITH {AMOUNTS_CTE}
SELECT file_no, app_id,
       {format_each(_CURRENCY_IN_FILE_TEMPLATE + "count(amnt) FILTER (currency = {0}) END AS count_currency_{0}", _CURRENCY_CODES)},
       {format_each(_CURRENCY_IN_FILE_TEMPLATE + "coalesce(avg(amnt) FILTER (currency = {0}), 0) END AS mean_currency_{0}", _CURRENCY_CODES)}
FROM amounts GROUP BY file_no, app_id
"""

RECENT_WINDOW_PROFILE = f"""
WITH {AMOUNTS_CTE},
spread AS (SELECT *, unnest([30, 90, 180, 360]) AS window_days FROM amounts),
inside AS (FROM spread WHERE days_before BETWEEN 0 AND window_days),
totals AS (
  SELECT app_id, window_days, count(*) AS n, {numeric_statistics_sql("amnt", "amnt")}, sum(amnt_rub) AS money
  FROM inside GROUP BY app_id, window_days)
SELECT app_id, window_days, coalesce(n, 0) AS row_count, amnt_mean, amnt_zero_share, coalesce(money, 0) AS amnt_rub_sum,
       coalesce(nunique, 0) AS mcc_nunique, most_pop AS mcc_most_pop
FROM (SELECT DISTINCT app_id, window_days FROM spread)
LEFT JOIN totals USING (app_id, window_days)
LEFT JOIN {categorical_statistics_sql("inside", "app_id, window_days", "mcc")} USING (app_id, window_days)
"""

EVENT_LOG_PROFILE = f"""
WITH known AS (
  SELECT user_id, event_type, CASE WHEN isfinite(value) THEN value END AS value FROM events WHERE user_id IS NOT NULL),
measured AS (SELECT user_id, {numeric_statistics_sql("value", "value")} FROM known GROUP BY user_id)
SELECT measured.*, coalesce(nunique, 0) AS event_type_nunique, most_pop AS event_type_most_pop,
       most_pop_share AS event_type_most_pop_share
FROM measured LEFT JOIN {categorical_statistics_sql("known", "user_id", "event_type")} USING (user_id)
"""
