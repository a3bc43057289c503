-- Upload rows that survive the cleaning rules, typed.
WITH parsed AS (
  SELECT source_file, line_no, tenant_id, customer_id, invoice_id,
         CASE WHEN regexp_matches(a, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(a AS DECIMAL(20,4)) END AS amt,
         CAST(coalesce(
    CASE WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN try_strptime(d, '%Y-%m-%d') END,
    CASE WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(d, '%Y-%m-%d %H:%M:%S') END,
    CASE WHEN regexp_matches(d, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(d, '%m/%d/%Y') END,
    CASE WHEN regexp_matches(d, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(d, '%d/%m/%Y') END,
    CASE WHEN regexp_matches(d, '^[0-9]{8}$') THEN try_strptime(substr(d, 1, 4) || '-' || substr(d, 5, 2) || '-' || substr(d, 7, 2), '%Y-%m-%d') END,
    CASE WHEN regexp_matches(d, '^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}$') THEN try_strptime(d, '%d %b %Y') END,
    CASE WHEN regexp_matches(d, '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') THEN try_strptime(d, '%Y/%m/%d') END) AS TIMESTAMP) AS ts
  FROM (SELECT *, regexp_replace(amount, '^\s+|\s+$', '', 'g') AS a, trim(transaction_date) AS d FROM payment_uploads)
), clean AS (
  SELECT source_file, line_no, tenant_id, customer_id, ts AS transaction_ts, nullif(invoice_id, '') AS invoice_id, amt AS amount
  FROM parsed WHERE customer_id IS NOT NULL AND customer_id <> '' AND amt IS NOT NULL AND amt > 0 AND ts IS NOT NULL
)
SELECT * FROM clean
