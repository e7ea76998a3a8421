"""DuckDB reference queries for the sequence jobs."""

from txscore.layout import BIN_COUNTS, FEATURES
from txscore.plans.shared_sql import (
    BIN_INDEX_TEMPLATE,
    VALID_CODE_TEMPLATE,
    LABELS_CTE,
    LAST_ROWS_CTE,
    SEQUENCES_CTE,
    format_each,
)

SEQUENCE_STORE_BUILD = f"""
WITH {SEQUENCES_CTE}
SELECT app_id, product, sequence_length, padded_length, sequences FROM padded JOIN applications USING (app_id)
"""

LABELLED_SEQUENCE_STORES = f"""
WITH {SEQUENCES_CTE}, {LABELS_CTE}
SELECT dataset, padded_length, count(*) AS applications, sum(flag)::BIGINT AS defaults,
       sum(sequence_length)::BIGINT AS real_steps, sum(padded_length - sequence_length)::BIGINT AS padding_steps,
       sum(list_sum(flatten(sequences)))::BIGINT AS code_sum
FROM padded JOIN labels USING (app_id) WHERE dataset IN ('train', 'val')
GROUP BY dataset, padded_length
"""

SEQUENCE_STORE_REFRESH = f"""
WITH {SEQUENCES_CTE},
earlier AS (
  SELECT app_id, padded_length AS previous_padded_length
  FROM (
    SELECT app_id, least(count(*), 750) AS sequence_length FROM card_transactions
    WHERE floor(file_no / 5) < (SELECT max(floor(file_no / 5)) FROM card_transactions) GROUP BY app_id)
  JOIN length_buckets USING (sequence_length))
SELECT app_id, previous_padded_length, padded_length, sequence_length, sequences
FROM padded LEFT JOIN earlier USING (app_id)
"""

DENSE_FEATURE_BINS = f"""
SELECT app_id, transaction_number, file_no, {format_each(BIN_INDEX_TEMPLATE + " AS {0}_bin", BIN_COUNTS)} FROM card_transactions
"""

LAST_TRANSACTIONS = f"WITH {LAST_ROWS_CTE} SELECT * FROM last_rows"

EVENT_LOG_SEQUENCES = f"""
SELECT user_id, count(*)::INT AS sequence_length, list(event_id ORDER BY recency DESC) AS event_ids,
       list(event_type ORDER BY recency DESC) AS event_types, list(value ORDER BY recency DESC) AS event_values
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id ORDER BY {format_each("{0} DESC NULLS LAST", ["ts", "event_id", "event_type", "value"])}) AS recency
  FROM events WHERE user_id IS NOT NULL)
WHERE recency <= 750
GROUP BY user_id
"""

INFERENCE_BATCHES = f"""
WITH {SEQUENCES_CTE},
placed AS (
  SELECT *, row_number() OVER (PARTITION BY padded_length ORDER BY app_id) - 1 AS place
  FROM padded JOIN applications USING (app_id))
SELECT app_id, dense_rank() OVER (ORDER BY padded_length, place // 128) AS batch_no, (place % 128 + 1)::INT AS slot,
       padded_length, ({VALID_CODE_TEMPLATE.format("product")})::BIGINT AS product,
       {", ".join(f"sequences[{n}]::BIGINT[] AS {name}" for n, name in enumerate(FEATURES, 1))}
FROM placed
"""
