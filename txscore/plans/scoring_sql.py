"""DuckDB reference queries for the tree model and embedding jobs."""

from txscore.layout import FEATURES
from txscore.plans.shared_sql import SEQUENCES_CTE, TREE_SCORING_CTE, unpivot_sql

TREE_MODEL_SCORES = f"WITH {TREE_SCORING_CTE} SELECT model_name, app_id, 1 / (1 + exp(-logit)) AS flag FROM logits"

TREE_FEATURE_IMPORTANCE = f"""
WITH {TREE_SCORING_CTE},
shifts AS (
  SELECT reached.model_name, app_id, feature, sum(other.leaf - reached.leaf) AS shift
  FROM (SELECT model_name, tree_no, app_id, feature, sum(bits) AS lost FROM tests GROUP BY ALL)
  JOIN reached USING (model_name, tree_no, app_id)
  JOIN leaves AS other ON other.model_name = reached.model_name AND other.tree_no = reached.tree_no
                      AND other.leaf_no = reached.leaf_no - lost
  GROUP BY ALL),
listed AS (
  SELECT model_name, unnest(column_names) AS feature
  FROM (SELECT DISTINCT model_name FROM tree_models)
  JOIN column_lists ON list_name = replace(model_name, 'model', 'cols'))
SELECT model_name, feature, avg(change) AS mean_change, max(change) AS max_change
FROM (
  SELECT model_name, feature, abs(1 / (1 + exp(-logit - coalesce(shift, 0))) - 1 / (1 + exp(-logit))) AS change
  FROM listed LEFT JOIN logits USING (model_name) LEFT JOIN shifts USING (model_name, app_id, feature))
GROUP BY ALL
"""

TRANSACTION_EMBEDDINGS = f"""
WITH {SEQUENCES_CTE},
vectors AS (
  SELECT feature, feature_no, code, weights[code * width + 1 : (code + 1) * width] AS vector
  FROM (SELECT *, unnest(range(cardinality + 1)) AS code FROM embedding_sizes)
  JOIN network_weights ON model_name = 'nn_model_1' AND tensor_name = 'embedding.' || feature)
SELECT app_id, step, flatten(list(vector ORDER BY feature_no)) AS embedding
FROM {unpivot_sql("steps", FEATURES, "app_id, step")} JOIN vectors USING (feature, code)
GROUP BY app_id, step
"""
