-- The 500 newest results of every batch.
WITH flat AS (
  SELECT result_id, tenant_id, batch_id, customer_id, cluster, segment,
         CASE WHEN ok THEN coalesce(TRY_CAST(json_extract_string(lrfm, '$.L') AS DOUBLE), 0) ELSE 0 END AS length,
         CASE WHEN ok THEN coalesce(TRY_CAST(json_extract_string(lrfm, '$.R') AS DOUBLE), 0) ELSE 0 END AS recency,
         CASE WHEN ok THEN coalesce(TRY_CAST(json_extract_string(lrfm, '$.F') AS DOUBLE), 0) ELSE 0 END AS frequency,
         CASE WHEN ok THEN coalesce(TRY_CAST(json_extract_string(lrfm, '$.M') AS DOUBLE), 0) ELSE 0 END AS monetary,
         ok AS has_lrfm, source, created_at, transaction_date, lrfm
  FROM (SELECT *, coalesce(json_valid(lrfm) AND json_type(lrfm) = 'OBJECT', false) AS ok FROM scoring_log)
), ranked AS (SELECT *, row_number() OVER (PARTITION BY tenant_id, batch_id ORDER BY created_at DESC, result_id DESC) AS position FROM flat WHERE batch_id IS NOT NULL)
SELECT tenant_id, batch_id, CAST(position AS INTEGER) AS position, result_id, customer_id, cluster, segment, length, recency, frequency, monetary, created_at FROM ranked WHERE position <= 500
