-- Segment events per tenant, day and segment in March 2018.
WITH events AS (
  SELECT tenant_id, segment, coalesce(transaction_date, CAST(created_at AS DATE)) AS event_date, true AS from_log FROM scoring_log
  UNION ALL
  SELECT t.tenant_id, coalesce(b.segment, 'Unknown'), b.last_transaction_date, false
  FROM baseline_snapshot b, (SELECT DISTINCT tenant_id FROM scoring_log) t WHERE b.last_transaction_date IS NOT NULL
)
SELECT tenant_id, event_date AS period_start, strftime(event_date, '%d %b') AS label, segment, count(*) AS events FROM events WHERE event_date BETWEEN DATE '2018-03-01' AND DATE '2018-03-31' GROUP BY ALL
