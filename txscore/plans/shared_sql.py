"""Common table expressions and SQL helpers shared by the DuckDB reference queries."""

from txscore.layout import (
    AMOUNT_SCALE,
    BIN_COUNTS,
    CODE_COLUMNS,
    FEATURES,
    NETWORK_SCORE_COLUMNS,
    SCORE_COLUMNS,
    TREE_SCORE_COLUMNS,
)

PROFILED_CODES = [
    code for code in CODE_COLUMNS if code not in ("income_flag", "country")
]
COUNTED_CODES = ("card_type", "mcc", "mcc_category", "hour", "weekofyear")
PIVOTED_CODES = [code for code in PROFILED_CODES if code != "weekofyear"]


def format_each(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for `{0}` in `template` and join the results with `separator`."""
    return separator.join(template.format(name) for name in names)


def unpivot_sql(source: str, columns, id_columns: str) -> str:
    """Build a subquery that unpivots `columns` of `source` into rows of `id_columns`, `feature` and `code`."""
    return (
        "("
        + format_each(
            f"SELECT {id_columns}, '{{0}}' AS feature, {{0}} AS code FROM {source}",
            columns,
            " UNION ALL ",
        )
        + ")"
    )


def row_mean_sql(columns) -> str:
    """Build an expression for the row-wise mean of non-null values, summed in column order."""
    total = format_each("coalesce({0}, 0)", columns, " + ")
    return f"({total}) / nullif({format_each('({0} IS NOT NULL)::INT', columns, ' + ')}, 0)"


def average_rank_sql(value: str, partition_by: str = "") -> str:
    """Build an expression for the average rank of `value`, optionally per `partition_by`. Nulls get a null rank."""
    partition_prefix = f"{partition_by}, " if partition_by else ""
    rank_expr = (
        f"rank() OVER (PARTITION BY {partition_prefix}{value} IS NULL ORDER BY {value})"
    )
    return f"CASE WHEN {value} IS NOT NULL THEN {rank_expr} + (count(*) OVER (PARTITION BY {partition_prefix}{value}) - 1) / 2 END"


def roc_auc_sql(source: str, group_by: str) -> str:
    """Build a query for `applications`, `defaults` and `roc_auc` per group of `source`, using the rank-sum formula."""
    return f"""
SELECT {group_by}, count(*) AS applications, sum(flag)::BIGINT AS defaults,
       (sum(place * flag) - sum(flag) * (sum(flag) + 1) / 2) / nullif(sum(flag) * sum(1 - flag), 0) AS roc_auc
FROM (SELECT *, {average_rank_sql("score", group_by)} AS place FROM {source} WHERE score IS NOT NULL)
GROUP BY {group_by}"""


def numeric_statistics_sql(
    measure: str, zero_column: str | None = None, total: str = "DOUBLE"
) -> str:
    """Build summary statistics for `measure`. With `zero_column`, add the non-null count, zero count and zero share."""
    base_stats = (
        f"avg({measure}) AS {measure}_mean, max({measure}) AS {measure}_max, min({measure}) AS {measure}_min, "
        f"coalesce(sum({measure}), 0)::{total} AS {measure}_sum, median({measure}::DOUBLE) AS {measure}_median, "
        f"stddev_samp({measure}) AS {measure}_std"
    )
    if zero_column is None:
        return base_stats
    zero_count = f"count(*) FILTER ({zero_column} = 0)"
    return (
        f"count({measure}) AS {measure}_count, {base_stats}, {zero_count} AS {measure}_zero_count, "
        f"{zero_count} / nullif(count({measure}), 0) AS {measure}_zero_share"
    )


def categorical_statistics_sql(source: str, keys: str, column: str) -> str:
    """Build a subquery for a column's `nunique`, `most_pop` and `most_pop_share` per `keys`, omitting all-null groups."""
    return f"""(
SELECT {keys}, count(*) AS nunique, first({column} ORDER BY n DESC, {column}) AS most_pop,
       max(n) / sum(n) AS most_pop_share
FROM (SELECT {keys}, {column}, count(*) AS n FROM {source} WHERE {column} IS NOT NULL GROUP BY {keys}, {column})
GROUP BY {keys})"""


AMOUNTS_CTE = f"""
amounts AS (
  SELECT *, exp({AMOUNT_SCALE}::DOUBLE * amnt) - 1 AS amnt_rub
  FROM (SELECT * REPLACE (CASE WHEN isfinite(amnt) THEN amnt END AS amnt) FROM card_transactions))"""

NUMERIC_FEATURES_CTE = f"""
numeric_features AS (
  SELECT app_id, {numeric_statistics_sql("amnt", "amnt")}, {numeric_statistics_sql("amnt_rub", "amnt")},
         {numeric_statistics_sql("hour_diff", total="BIGINT")}, {numeric_statistics_sql("days_before", total="BIGINT")}
  FROM amounts GROUP BY app_id)"""

_CATEGORICAL_COLUMNS = ", ".join(
    (
        f"coalesce(max(nunique) FILTER (feature = '{code}'), 0) AS {code}_nunique, "
        if code in COUNTED_CODES
        else ""
    )
    + format_each(
        f"max({{0}}) FILTER (feature = '{code}') AS {code}_{{0}}",
        ["most_pop", "most_pop_share"],
    )
    for code in PROFILED_CODES
)

CATEGORICAL_FEATURES_CTE = f"""
categorical_features AS (
  SELECT app_id, {_CATEGORICAL_COLUMNS}
  FROM (SELECT DISTINCT app_id FROM card_transactions)
  LEFT JOIN {categorical_statistics_sql(unpivot_sql("card_transactions", PROFILED_CODES, "app_id"), "app_id, feature", "code")} USING (app_id)
  GROUP BY app_id)"""

PIVOT_CELLS_CTE = f"""
cells AS (
  SELECT app_id, feature, code, count(*) AS row_count, count(amnt) AS amnt_count, coalesce(avg(amnt), 0) AS amnt_mean
  FROM {unpivot_sql("amounts", PIVOTED_CODES, "app_id, amnt")} WHERE code IS NOT NULL GROUP BY app_id, feature, code)"""

FEATURE_VALUES_CTE = f"""{AMOUNTS_CTE}, {NUMERIC_FEATURES_CTE}, {CATEGORICAL_FEATURES_CTE}, {PIVOT_CELLS_CTE},
grid AS (
  SELECT app_id, feature || '_' || code AS cell, coalesce(amnt_count, 0) AS n, coalesce(amnt_mean, 0) AS mean
  FROM (
    SELECT app_id, unnest((
      SELECT list({{'feature': feature, 'code': code}})
      FROM (SELECT feature, unnest(range(1, cardinality + 1)) AS code FROM embedding_sizes)
      WHERE feature IN ({format_each("'{0}'", PIVOTED_CODES)})), recursive := true)
    FROM numeric_features)
  LEFT JOIN cells USING (app_id, feature, code)),
feature_values AS (
  SELECT app_id, feature, value
  FROM (SELECT app_id, COLUMNS(* EXCLUDE (app_id))::DOUBLE
        FROM (FROM numeric_features JOIN categorical_features USING (app_id)))
       UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (app_id))))
  UNION ALL SELECT app_id, 'count_' || cell, n FROM grid
  UNION ALL SELECT app_id, 'mean_' || cell, mean FROM grid)"""

LAST_ROWS_CTE = f"""
last_rows AS (
  SELECT app_id, (row_number() OVER (PARTITION BY app_id ORDER BY transaction_number, file_no))::INT AS step,
         * EXCLUDE (app_id)
  FROM (
    FROM card_transactions
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY transaction_number DESC, file_no DESC) <= 750))"""

BIN_INDEX_TEMPLATE = """
len(list_filter((SELECT edges FROM bin_edges WHERE feature = '{0}'), lambda e: e <= {0} OR {0} IS NULL))::INT"""
VALID_CODE_TEMPLATE = "CASE WHEN {0} BETWEEN 0 AND (SELECT cardinality FROM embedding_sizes WHERE feature = '{0}') THEN {0} ELSE 0 END"

SEQUENCES_CTE = f"""{LAST_ROWS_CTE},
steps AS (SELECT app_id, step, {format_each(VALID_CODE_TEMPLATE + " AS {0}", CODE_COLUMNS)}, {format_each(BIN_INDEX_TEMPLATE + " AS {0}", BIN_COUNTS)} FROM last_rows),
unpadded AS (
  SELECT app_id, count(*)::INT AS sequence_length, [{format_each("list({0} ORDER BY step)", FEATURES)}] AS sequences
  FROM steps GROUP BY app_id),
padded AS (
  SELECT app_id, unpadded.sequence_length, padded_length,
         list_transform(sequences, lambda codes: list_resize(codes, padded_length, 0)) AS sequences
  FROM unpadded JOIN length_buckets ON unpadded.sequence_length = length_buckets.sequence_length)"""

LABELS_CTE = "labels AS (FROM applications WHERE flag IN (0, 1))"

MAX_SCORES_CTE = """
best AS (SELECT model_name, app_id, max(score) FILTER (isfinite(score)) AS score FROM model_scores GROUP BY ALL)"""

PIVOTED_SCORES_CTE = f"""
gathered AS (
  SELECT *, {row_mean_sql(TREE_SCORE_COLUMNS)} AS mean_boosting
  FROM (
    SELECT app_id, {format_each("max(score) FILTER (model_name = '{0}') AS {0}", SCORE_COLUMNS)}, count(*)::INT AS models_seen
    FROM best WHERE model_name IN ({format_each("'{0}'", SCORE_COLUMNS)}) GROUP BY app_id))"""

BLENDED_CTE = f"""{PIVOTED_SCORES_CTE},
blended AS (
  SELECT *, {row_mean_sql(["boost_rank", *(f"{network}_rank" for network in NETWORK_SCORE_COLUMNS)])} AS blend
  FROM (
    SELECT *, {average_rank_sql("mean_boosting")} AS boost_rank, {format_each(average_rank_sql("{0}") + " AS {0}_rank", SCORE_COLUMNS)}
    FROM gathered WHERE models_seen = {len(SCORE_COLUMNS)}))"""

TREE_SCORING_CTE = f"""{FEATURE_VALUES_CTE},
inputs AS (
  SELECT feature_values.* FROM feature_values JOIN applications USING (app_id)
  UNION ALL SELECT app_id, 'product', product FROM applications JOIN numeric_features USING (app_id)),
tests AS (
  SELECT model_name, tree_no, app_id, feature,
         if((op = 'gt' AND value > threshold) OR (op = 'eq' AND value = threshold), 1 << level, 0) AS bits
  FROM (SELECT model_name, tree_no, unnest(range(len(splits))) AS level, unnest(splits, recursive := true)
        FROM tree_models)
  JOIN inputs USING (feature)),
leaves AS (SELECT model_name, tree_no, unnest(range(len(leaves))) AS leaf_no, unnest(leaves) AS leaf FROM tree_models),
reached AS (
  FROM (SELECT model_name, tree_no, app_id, sum(bits)::BIGINT AS leaf_no FROM tests GROUP BY ALL)
  JOIN leaves USING (model_name, tree_no, leaf_no)),
logits AS (SELECT model_name, app_id, sum(leaf) AS logit FROM reached GROUP BY ALL)"""

CSV_FIELDS_SQL = "list_transform(string_split(line_text, ','), lambda field: trim(field, ' ' || chr(13)))"
