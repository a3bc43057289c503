-- Segment events per tenant, Monday-start week and segment in 2018-01-01..2018-06-30.
WITH events AS (
  SELECT tenant_id, segment, coalesce(transaction_date, CAST(created_at AS DATE)) AS event_date, true AS from_log FROM scoring_log
  UNION ALL
  SELECT t.tenant_id, coalesce(b.segment, 'Unknown'), b.last_transaction_date, false
  FROM baseline_snapshot b, (SELECT DISTINCT tenant_id FROM scoring_log) t WHERE b.last_transaction_date IS NOT NULL
), p AS (SELECT tenant_id, CAST(date_trunc('week', event_date) AS DATE) AS period_start, segment FROM events WHERE event_date BETWEEN DATE '2018-01-01' AND DATE '2018-06-30')
SELECT tenant_id, period_start, strftime(period_start, '%d %b') AS label, segment, count(*) AS events FROM p GROUP BY ALL
