"""DuckDB reference queries for the ranking and blending jobs."""

from txscore.layout import (
    NETWORK_MEMBERS,
    SCORE_COLUMNS,
    TREE_SCORE_COLUMNS,
    TREE_MEMBERS,
)
from txscore.plans.shared_sql import (
    MAX_SCORES_CTE,
    BLENDED_CTE,
    CSV_FIELDS_SQL,
    format_each,
    average_rank_sql,
)

BLEND_SCORE_FILES = f"""
WITH models(file_name, model_name) AS (VALUES {format_each("('{0.file}', '{0.column}')", TREE_MEMBERS + NETWORK_MEMBERS)}),
parsed AS (
  SELECT model_name, try_cast(f[1] AS BIGINT) AS app_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(f[2] AS DOUBLE) END AS score
  FROM (SELECT model_name, {CSV_FIELDS_SQL} AS f FROM score_lines JOIN models USING (file_name) WHERE line_no <> 1)
  WHERE len(f) = 2 AND regexp_full_match(f[1], '[0-9]{{1,18}}')),
best AS (SELECT model_name, app_id, max(score) FILTER (isfinite(score)) AS score FROM parsed GROUP BY ALL),
{BLENDED_CTE}
SELECT app_id, blend AS flag FROM blended
"""

RANK_BLEND_DETAIL = f"""
WITH {MAX_SCORES_CTE}, {BLENDED_CTE}
SELECT app_id, {format_each("{0}", SCORE_COLUMNS)},
       {format_each("e_score_{0} / sum(e_score_{0}) OVER () AS nn_{0}_soft, score_{0}_rank AS nn_{0}_rank", [1, 2, 3])},
       {format_each("e_{0} / sum(e_{0}) OVER () AS {0}_soft, {0}_rank", TREE_SCORE_COLUMNS)},
       mean_boosting, boost_rank, blend AS flag
FROM (SELECT *, {format_each("exp({0} - max({0}) OVER ()) AS e_{0}", SCORE_COLUMNS)} FROM blended)
"""

SCORE_AVERAGE_RANKS = f"WITH {MAX_SCORES_CTE} SELECT *, {average_rank_sql('score', 'model_name')} AS score_rank FROM best"

SCORE_SOFTMAX = f"""
WITH {MAX_SCORES_CTE}
SELECT model_name, app_id, score, term / sum(term) OVER (PARTITION BY model_name) AS weight
FROM (SELECT *, exp(score - max(score) OVER (PARTITION BY model_name)) AS term FROM best)
"""
