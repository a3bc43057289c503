-- Per tenant, customers by segment of their previous and of their latest scoring (scored at least twice).
WITH ranked AS (
  SELECT tenant_id, customer_id, segment,
         row_number() OVER (PARTITION BY tenant_id, customer_id ORDER BY created_at DESC, result_id DESC) AS position
  FROM scoring_log WHERE customer_id IS NOT NULL
), pairs AS (
  SELECT tenant_id, customer_id,
         max(segment) FILTER (WHERE position = 2) AS from_segment,
         max(segment) FILTER (WHERE position = 1) AS to_segment,
         count(*) FILTER (WHERE position <= 2) AS n
  FROM ranked GROUP BY tenant_id, customer_id
)
SELECT tenant_id, from_segment, to_segment, count(*) AS customers FROM pairs WHERE n = 2 GROUP BY ALL
