"""DuckDB reference queries for the history store jobs."""

from txscore.layout import FEATURES
from txscore.plans.shared_sql import (
    AMOUNTS_CTE,
    SEQUENCES_CTE,
    categorical_statistics_sql,
)

# Expected output of `history_store_build`, excluding the partition column, which depends on Spark's hash function.
HISTORY_SUMMARIES = f"""
WITH {AMOUNTS_CTE}, {SEQUENCES_CTE},
measured AS (
  SELECT app_id, count(*) AS row_count, avg(amnt) AS amnt_mean, median(amnt) AS amnt_median FROM amounts GROUP BY ALL),
checks AS (SELECT app_id, sum(step * ({" + ".join(FEATURES)}))::BIGINT AS sequence_check FROM steps GROUP BY ALL)
SELECT app_id, product, row_count, amnt_mean, amnt_median, most_pop AS mcc_most_pop, sequence_check
FROM measured JOIN checks USING (app_id) LEFT JOIN applications USING (app_id)
LEFT JOIN {categorical_statistics_sql("card_transactions", "app_id", "mcc")} USING (app_id)
"""

HISTORY_STORE_REFRESH = f"""
WITH {AMOUNTS_CTE},
measured AS (
  SELECT app_id, count(*) AS row_count, max(file_no) AS last_file_no, avg(amnt) AS amnt_mean,
         median(amnt) AS amnt_median
  FROM amounts GROUP BY ALL)
SELECT measured.*, most_pop AS mcc_most_pop
FROM measured LEFT JOIN {categorical_statistics_sql("card_transactions", "app_id", "mcc")} USING (app_id)
"""
