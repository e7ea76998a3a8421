"""DuckDB reference queries for the evaluation jobs."""

from itertools import combinations

from txscore.layout import NETWORK_SCORE_COLUMNS, SCORE_COLUMNS, TREE_SCORE_COLUMNS
from txscore.plans.shared_sql import (
    MAX_SCORES_CTE,
    BLENDED_CTE,
    PIVOTED_SCORES_CTE,
    LABELS_CTE,
    roc_auc_sql,
    format_each,
    row_mean_sql,
    average_rank_sql,
)

_SCORED_CTE = f"{MAX_SCORES_CTE}, {LABELS_CTE}, scored AS (FROM best JOIN labels USING (app_id) WHERE score IS NOT NULL)"

_LOSSES_CTE = f"""{_SCORED_CTE},
losses AS (
  SELECT *, greatest(score, 0) - score * flag + ln(1 + exp(-abs(score))) AS loss
  FROM scored WHERE model_name IN ({format_each("'{0}'", NETWORK_SCORE_COLUMNS)}))"""

_LABELLED_BLEND_CTE = f"""{MAX_SCORES_CTE}, {BLENDED_CTE}, {LABELS_CTE},
scored AS (SELECT labels.*, blend AS score FROM blended JOIN labels USING (app_id) WHERE blend IS NOT NULL)"""


def _rank_correlation_sql(model_a: str, model_b: str) -> str:
    return f"""
SELECT '{model_a}' AS model_a, '{model_b}' AS model_b, count(*) AS applications,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (
  SELECT {average_rank_sql(model_a)} AS x, {average_rank_sql(model_b)} AS y
  FROM gathered WHERE {model_a} IS NOT NULL AND {model_b} IS NOT NULL)"""


def _ablated_blend_sql(left_out: str) -> str:
    tree_mean_sql = row_mean_sql(
        [tree for tree in TREE_SCORE_COLUMNS if tree != left_out]
    )
    rank_columns = [
        "tree_rank",
        *(
            f"{network}_rank"
            for network in NETWORK_SCORE_COLUMNS
            if network != left_out
        ),
    ]
    return f"""
SELECT '{left_out}' AS left_out, app_id, {row_mean_sql(rank_columns)} AS score
FROM (SELECT *, {average_rank_sql("trees")} AS tree_rank FROM (SELECT *, {tree_mean_sql} AS trees FROM blended))"""


MODEL_ROC_AUC = f"WITH {_SCORED_CTE} {roc_auc_sql('scored', 'model_name, dataset')}"

MODEL_LOG_LOSS = f"""
WITH {_LOSSES_CTE} SELECT model_name, dataset, count(*) AS applications, avg(loss) AS log_loss FROM losses GROUP BY ALL
"""

RUNNING_BATCH_LOSS = f"""
WITH {_LOSSES_CTE},
batches AS (
  SELECT model_name, batch_no, count(*) AS applications, avg(loss) AS batch_loss
  FROM (
    SELECT *, (row_number() OVER (PARTITION BY model_name ORDER BY app_id) + 63) // 64 AS batch_no
    FROM losses WHERE dataset = 'train')
  GROUP BY ALL)
SELECT *, avg(batch_loss) OVER (PARTITION BY model_name ORDER BY batch_no) AS running_loss,
       batch_no % 500 = 0 OR batch_no = max(batch_no) OVER (PARTITION BY model_name) AS reported
FROM batches
"""

MODEL_RANK_CORRELATION = f"""
WITH {MAX_SCORES_CTE}, {PIVOTED_SCORES_CTE} {" UNION ALL ".join(_rank_correlation_sql(*pair) for pair in combinations(sorted(SCORE_COLUMNS), 2))}
"""

BLEND_AUC_BY_PRODUCT = (
    f"WITH {_LABELLED_BLEND_CTE} {roc_auc_sql('scored', 'dataset, product')}"
)

BLEND_ABLATION = f"""
WITH {MAX_SCORES_CTE}, {BLENDED_CTE}, {LABELS_CTE},
scored AS (
  FROM ({" UNION ALL ".join(map(_ablated_blend_sql, ["none", *SCORE_COLUMNS]))}) JOIN labels USING (app_id) WHERE dataset = 'val')
SELECT left_out, coalesce(applications, 0) AS applications, roc_auc
FROM (SELECT unnest([{format_each("'{0}'", ["none", *SCORE_COLUMNS])}]) AS left_out)
LEFT JOIN ({roc_auc_sql("scored", "left_out")}) USING (left_out)
"""

BLEND_CUTOFF_CURVE = f"""
WITH {_LABELLED_BLEND_CTE},
placed AS (
  SELECT score AS cutoff, row_number() OVER rising AS place, count(*) OVER rising AS approved,
         (sum(flag) OVER rising)::BIGINT AS defaults
  FROM scored WINDOW rising AS (ORDER BY score))
SELECT target::INT AS target_percent, cutoff, approved, defaults, defaults / approved AS default_rate
FROM range(1, 101) AS targets(target) JOIN placed ON place = (target * (SELECT count(*) FROM scored) + 99) // 100
"""
