-- Baseline customers a tenant never rescored with LRFM.
WITH base AS (
  SELECT customer_id, coalesce(CASE WHEN regexp_matches(regexp_replace(length, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(length, '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0) AS length, coalesce(CASE WHEN regexp_matches(regexp_replace(recency, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(recency, '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0) AS recency, coalesce(CASE WHEN regexp_matches(regexp_replace(frequency, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(frequency, '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0) AS frequency,
         coalesce(CASE WHEN regexp_matches(regexp_replace(monetary, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(monetary, '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0) AS monetary, coalesce(cluster, 0) AS cluster, coalesce(segment, 'Unknown') AS segment,
         pattern, recommendation, last_transaction_date, joined_date
  FROM baseline_snapshot
), clean AS (
  SELECT * FROM base
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY recency, monetary DESC, cluster, segment) = 1
), tenants AS (SELECT DISTINCT tenant_id FROM scoring_log), notres AS (
  SELECT t.tenant_id, c.customer_id, c.cluster, c.segment, c.recency, c.frequency, c.monetary
  FROM clean c, tenants t
  WHERE NOT EXISTS (SELECT 1 FROM scoring_log s WHERE s.tenant_id = t.tenant_id AND s.customer_id = c.customer_id AND s.lrfm IS NOT NULL)
)
SELECT * FROM notres
