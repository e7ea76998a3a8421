"""DuckDB reference queries that define the expected results of corpus jobs."""

_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

BENCHMARK_SEARCH = f"""
WITH counts AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY ALL),
sizes AS (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY doc_id),
lengths AS (SELECT doc_id, 10 + (90 * n * count(*) OVER ()) // sum(n) OVER () AS m FROM sizes),
weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM sizes) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts GROUP BY term
),
wanted AS (SELECT DISTINCT item_id, {_TERMS_SQL} AS term FROM benchmark),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM wanted JOIN weights USING (term) JOIN counts USING (term) JOIN lengths USING (doc_id) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
