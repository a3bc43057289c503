-- Each tenant's fifty most recent batches.
WITH b AS (SELECT tenant_id, batch_id, source, count(*) AS rows, min(created_at) AS started_at FROM scoring_log WHERE batch_id IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY started_at DESC, batch_id, source) AS position FROM b)
SELECT tenant_id, CAST(position AS INTEGER) AS position, batch_id, source, rows, started_at FROM ranked WHERE position <= 50
