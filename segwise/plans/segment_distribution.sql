-- Count and mean R, F, M per tenant, cluster and segment plus an all-customers row.
-- Means are exact and rounded half-up to cents with integer arithmetic.
WITH flat AS (
  SELECT result_id, tenant_id, batch_id, customer_id, cluster, segment,
         CASE WHEN ok THEN coalesce(TRY_CAST(json_extract_string(lrfm, '$.L') AS DOUBLE), 0) ELSE 0 END AS length,
         CASE WHEN ok THEN coalesce(TRY_CAST(json_extract_string(lrfm, '$.R') AS DOUBLE), 0) ELSE 0 END AS recency,
         CASE WHEN ok THEN coalesce(TRY_CAST(json_extract_string(lrfm, '$.F') AS DOUBLE), 0) ELSE 0 END AS frequency,
         CASE WHEN ok THEN coalesce(TRY_CAST(json_extract_string(lrfm, '$.M') AS DOUBLE), 0) ELSE 0 END AS monetary,
         ok AS has_lrfm, source, created_at, transaction_date, lrfm
  FROM (SELECT *, coalesce(json_valid(lrfm) AND json_type(lrfm) = 'OBJECT', false) AS ok FROM scoring_log)
), base AS (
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
), pop AS (
  SELECT tenant_id, result_id AS row_ref,
         CASE WHEN customer_id IS NULL OR customer_id = '' THEN 'db-anon-' || result_id ELSE customer_id END AS customer_id,
         cluster, segment, recency, frequency, monetary, true AS from_log
  FROM flat WHERE has_lrfm
  UNION ALL
  SELECT tenant_id, NULL, customer_id, cluster, segment, recency, frequency, monetary, false FROM notres
), dist AS (SELECT * FROM pop WHERE frequency <= 10)
SELECT tenant_id, CAST(cluster AS VARCHAR) AS segment_id, cluster, segment AS segment_name, count(*) AS customers, sign(CAST(sum(CAST(recency AS DECIMAL(30,8))) * 100000000 AS HUGEINT)) * ((abs(CAST(sum(CAST(recency AS DECIMAL(30,8))) * 100000000 AS HUGEINT)) + count(*) * 500000) // (count(*) * 1000000)) / 100.0 AS avg_recency, sign(CAST(sum(CAST(frequency AS DECIMAL(30,8))) * 100000000 AS HUGEINT)) * ((abs(CAST(sum(CAST(frequency AS DECIMAL(30,8))) * 100000000 AS HUGEINT)) + count(*) * 500000) // (count(*) * 1000000)) / 100.0 AS avg_frequency, sign(CAST(sum(CAST(monetary AS DECIMAL(30,8))) * 100000000 AS HUGEINT)) * ((abs(CAST(sum(CAST(monetary AS DECIMAL(30,8))) * 100000000 AS HUGEINT)) + count(*) * 500000) // (count(*) * 1000000)) / 100.0 AS avg_monetary,
  CASE cluster WHEN 0 THEN '#ef4444' WHEN 1 THEN '#06b6d4' WHEN 2 THEN '#f97316' WHEN 3 THEN '#22c55e' ELSE '#94a3b8' END AS color, 'Customers in the ' || segment || ' segment.' AS description
FROM dist GROUP BY tenant_id, cluster, segment
UNION ALL
SELECT tenant_id, 'all', NULL, 'All Customers', count(*), sign(CAST(sum(CAST(recency AS DECIMAL(30,8))) * 100000000 AS HUGEINT)) * ((abs(CAST(sum(CAST(recency AS DECIMAL(30,8))) * 100000000 AS HUGEINT)) + count(*) * 500000) // (count(*) * 1000000)) / 100.0, sign(CAST(sum(CAST(frequency AS DECIMAL(30,8))) * 100000000 AS HUGEINT)) * ((abs(CAST(sum(CAST(frequency AS DECIMAL(30,8))) * 100000000 AS HUGEINT)) + count(*) * 500000) // (count(*) * 1000000)) / 100.0, sign(CAST(sum(CAST(monetary AS DECIMAL(30,8))) * 100000000 AS HUGEINT)) * ((abs(CAST(sum(CAST(monetary AS DECIMAL(30,8))) * 100000000 AS HUGEINT)) + count(*) * 500000) // (count(*) * 1000000)) / 100.0, '#18181b', 'Global overview of all segmented customers.' FROM dist GROUP BY tenant_id
