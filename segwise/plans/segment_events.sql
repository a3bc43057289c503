-- Dated segment events of the log and the baseline per tenant.
WITH events AS (
  SELECT tenant_id, segment, coalesce(transaction_date, CAST(created_at AS DATE)) AS event_date, true AS from_log FROM scoring_log
  UNION ALL
  SELECT t.tenant_id, coalesce(b.segment, 'Unknown'), b.last_transaction_date, false
  FROM baseline_snapshot b, (SELECT DISTINCT tenant_id FROM scoring_log) t WHERE b.last_transaction_date IS NOT NULL
)
SELECT * FROM events
