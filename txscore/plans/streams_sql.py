"""DuckDB reference queries for the streaming jobs' output tables after all files have been processed."""

from txscore.layout import SCORE_COLUMNS, TREE_SCORE_COLUMNS, TREE_MEMBERS
from txscore.plans.shared_sql import (
    AMOUNTS_CTE,
    MAX_SCORES_CTE,
    PIVOTED_SCORES_CTE,
    NUMERIC_FEATURES_CTE,
    SEQUENCES_CTE,
    TREE_SCORING_CTE,
    categorical_statistics_sql,
    format_each,
)

_ROW_COUNTS = (
    "(SELECT app_id, count(*) AS row_count FROM card_transactions GROUP BY app_id)"
)

STREAM_TRANSACTIONS_LOAD = """
SELECT app_id, count(*) AS stored_rows, count(DISTINCT transaction_number) AS distinct_numbers,
       coalesce(sum(amnt) FILTER (isfinite(amnt)), 0) AS amnt_sum
FROM (SELECT DISTINCT * EXCLUDE (file_no) FROM card_transactions)
GROUP BY app_id
"""

STREAM_APPLICATION_PROFILE = f"""
WITH {AMOUNTS_CTE}, {NUMERIC_FEATURES_CTE}
SELECT app_id, row_count, amnt_count, amnt_mean, amnt_min, amnt_max, amnt_std, amnt_zero_count, amnt_rub_sum,
       coalesce(nunique, 0) AS mcc_nunique, most_pop AS mcc_most_pop, most_pop_share AS mcc_most_pop_share
FROM numeric_features JOIN {_ROW_COUNTS} USING (app_id)
LEFT JOIN {categorical_statistics_sql("amounts", "app_id", "mcc")} USING (app_id)
"""

STREAM_LAST_SEQUENCES = f"""
WITH {SEQUENCES_CTE} SELECT app_id, row_count, sequence_length, sequences FROM unpadded JOIN {_ROW_COUNTS} USING (app_id)
"""

STREAM_TREE_SCORING = f"""
WITH {TREE_SCORING_CTE},
scored AS (
  SELECT app_id, {format_each("max(1 / (1 + exp(-logit))) FILTER (model_name = '{0.model}') AS {0.column}", TREE_MEMBERS)}
  FROM logits GROUP BY app_id)
SELECT app_id, scored.app_id IS NOT NULL AS has_history, {format_each("{0}", TREE_SCORE_COLUMNS)},
       list_avg([{format_each("{0}", TREE_SCORE_COLUMNS)}]) AS mean_boosting
FROM applications LEFT JOIN scored USING (app_id)
"""

STREAM_SCORE_ASSEMBLY = f"""
WITH {MAX_SCORES_CTE}, {PIVOTED_SCORES_CTE}
SELECT app_id, {format_each("{0}", SCORE_COLUMNS)}, mean_boosting, models_seen, models_seen = {len(SCORE_COLUMNS)} AS ready FROM gathered
"""
