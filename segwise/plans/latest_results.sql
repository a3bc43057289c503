-- Newest scoring per tenant and customer (ties: larger result id).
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
)
SELECT tenant_id, customer_id, result_id, batch_id, cluster, segment, length, recency, frequency, monetary, has_lrfm, source, created_at, transaction_date FROM latest
