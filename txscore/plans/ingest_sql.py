"""DuckDB reference queries for the ingest jobs."""

from txscore.layout import CODE_COLUMNS, FEATURES, SCORE_COLUMNS
from txscore.plans.shared_sql import CSV_FIELDS_SQL, format_each

_OUT_OF_RANGE_TEMPLATE = "{0} NOT BETWEEN 0 AND (SELECT cardinality FROM embedding_sizes WHERE feature = '{0}')"

TRANSACTIONS_LOAD = f"""
SELECT file_no, verdict, count(*) AS row_count, count(DISTINCT app_id) AS applications
FROM (
  SELECT file_no, app_id,
         CASE WHEN {format_each("{0} IS NULL", FEATURES, " OR ")} OR NOT isfinite(amnt) THEN 'missing_value'
              WHEN {format_each(_OUT_OF_RANGE_TEMPLATE, CODE_COLUMNS, " OR ")} THEN 'bad_code'
              ELSE 'accepted' END AS verdict
  FROM card_transactions)
GROUP BY ALL
"""

APPLICATIONS_CSV_LOAD = f"""
SELECT line_id, verdict,
       CASE WHEN verdict = 'accepted' THEN try_cast(f[1] AS BIGINT) END AS app_id,
       CASE WHEN verdict = 'accepted' THEN try_cast(f[2] AS INT) END AS product,
       CASE WHEN verdict = 'accepted' THEN try_cast(f[3] AS INT) END AS flag
FROM (
  SELECT *, CASE WHEN f IS NULL OR len(f) NOT IN (2, 3) THEN 'bad_shape'
                 WHEN NOT regexp_full_match(f[1], '[0-9]{{1,18}}') THEN 'bad_app_id'
                 WHEN NOT regexp_full_match(f[2], '[0-9]{{1,9}}') THEN 'bad_product'
                 WHEN f[3] NOT IN ('', '0', '1') THEN 'bad_flag'
                 ELSE 'accepted' END AS verdict
  FROM (SELECT line_id, {CSV_FIELDS_SQL} AS f FROM application_lines WHERE line_no <> 1))
"""

APPLICATIONS_UPSERT = f"""
WITH delivered AS (
  SELECT app_id, last(product ORDER BY line_id) AS new_product,
         last(flag ORDER BY line_id) FILTER (flag IS NOT NULL) AS new_flag
  FROM ({APPLICATIONS_CSV_LOAD}) WHERE verdict = 'accepted' GROUP BY app_id)
SELECT app_id, coalesce(new_product, old.product) AS product, coalesce(new_flag, old.flag) AS flag, dataset,
       CASE WHEN old.app_id IS NULL THEN 'inserted'
            WHEN coalesce(new_product, old.product) IS DISTINCT FROM old.product
              OR coalesce(new_flag, old.flag) IS DISTINCT FROM old.flag THEN 'updated'
            ELSE 'kept' END AS outcome
FROM applications AS old FULL JOIN delivered USING (app_id)
"""

TRANSACTIONS_UPSERT = """
SELECT *, min(file_no) OVER (PARTITION BY app_id, transaction_number) AS first_file_no
FROM card_transactions
QUALIFY row_number() OVER (PARTITION BY app_id, transaction_number ORDER BY file_no DESC) = 1
"""

HISTORY_INTEGRITY = f"""
WITH numbers AS (
  SELECT app_id, transaction_number, sum(n) AS copies, count(*) AS versions
  FROM (SELECT app_id, transaction_number, {format_each("{0}", FEATURES)}, count(*) AS n FROM card_transactions GROUP BY ALL)
  GROUP BY ALL),
spread AS (SELECT app_id, count(DISTINCT file_no) AS file_count FROM card_transactions GROUP BY app_id)
SELECT app_id, sum(copies)::BIGINT AS row_count, count(*) AS distinct_numbers,
       max(transaction_number) - min(transaction_number) + 1 - count(*) AS missing_numbers,
       count(*) FILTER (copies > 1) AS repeated_numbers, count(*) FILTER (versions > 1) AS corrected_numbers, file_count
FROM numbers JOIN spread USING (app_id)
GROUP BY app_id, file_count
"""

SCORING_COVERAGE = f"""
SELECT *, CASE WHEN NOT registered THEN 'unregistered' WHEN row_count = 0 THEN 'no_transactions'
               WHEN len(missing_models) > 0 THEN 'missing_scores' ELSE 'complete' END AS status
FROM (
  SELECT app_id, dataset IS NOT NULL AS registered, coalesce(n, 0) AS row_count,
         list_filter([{format_each("'{0}'", SCORE_COLUMNS)}], lambda m: NOT list_contains(coalesce(models, []), m)) AS missing_models
  FROM applications
  FULL JOIN (SELECT app_id, count(*) AS n FROM card_transactions GROUP BY app_id) USING (app_id)
  FULL JOIN (SELECT app_id, list(DISTINCT model_name) AS models FROM model_scores GROUP BY app_id) USING (app_id))
"""
