-- Each tenant's newest scorings overlaid on the cleaned baseline.
WITH flat AS (
  SELECT result_id, tenant_id, batch_id, customer_id, cluster, segment,
         CASE WHEN ok THEN coalesce(TRY_CAST(json_extract_string(lrfm, '$.L') AS DOUBLE), 0) ELSE 0 END AS length,
         CASE WHEN ok THEN coalesce(TRY_CAST(json_extract_string(lrfm, '$.R') AS DOUBLE), 0) ELSE 0 END AS recency,
         CASE WHEN ok THEN coalesce(TRY_CAST(json_extract_string(lrfm, '$.F') AS DOUBLE), 0) ELSE 0 END AS frequency,
         CASE WHEN ok THEN coalesce(TRY_CAST(json_extract_string(lrfm, '$.M') AS DOUBLE), 0) ELSE 0 END AS monetary,
         ok AS has_lrfm, source, created_at, transaction_date, lrfm
  FROM (SELECT *, coalesce(json_valid(lrfm) AND json_type(lrfm) = 'OBJECT', false) AS ok FROM scoring_log)
), latest AS (
  SELECT * FROM flat
  QUALIFY row_number() OVER (PARTITION BY tenant_id, customer_id ORDER BY created_at DESC, result_id DESC) = 1
), base AS (
  SELECT customer_id, coalesce(CASE WHEN regexp_matches(regexp_replace(length, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(length, '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0) AS length, coalesce(CASE WHEN regexp_matches(regexp_replace(recency, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(recency, '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0) AS recency, coalesce(CASE WHEN regexp_matches(regexp_replace(frequency, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(frequency, '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0) AS frequency,
         coalesce(CASE WHEN regexp_matches(regexp_replace(monetary, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(monetary, '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0) AS monetary, coalesce(cluster, 0) AS cluster, coalesce(segment, 'Unknown') AS segment,
         pattern, recommendation, last_transaction_date, joined_date
  FROM baseline_snapshot
), clean AS (
  SELECT * FROM base
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY recency, monetary DESC, cluster, segment) = 1
), tenants AS (SELECT DISTINCT tenant_id FROM scoring_log), current AS (
  SELECT tenant_id, customer_id, cluster, segment, length, recency, frequency, monetary, true AS from_log FROM latest
  UNION ALL
  SELECT t.tenant_id, c.customer_id, c.cluster, c.segment, c.length, c.recency, c.frequency, c.monetary, false
  FROM clean c, tenants t
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.tenant_id = t.tenant_id AND l.customer_id = c.customer_id)
)
SELECT * FROM current
