-- Daily active and new shoppers over March 2018, every day present.
WITH lines AS (
  SELECT user_id, order_time FROM order_lines WHERE order_date IS NOT NULL AND user_id IS NOT NULL AND order_id IS NOT NULL AND order_time IS NOT NULL
), seen AS (
  SELECT user_id, min(order_time) AS fs FROM lines GROUP BY user_id
), buckets AS (
  SELECT TIMESTAMP '2018-03-01 00:00:00' + i * INTERVAL 1 DAY AS b FROM range(31) t(i)
)
SELECT b AS bucket_start, strftime(b, '%d %b') AS label,
       (SELECT count(DISTINCT user_id) FROM lines WHERE order_time >= b AND order_time < b + INTERVAL 1 DAY) AS active_accounts,
       (SELECT count(*) FROM seen WHERE fs >= b AND fs < b + INTERVAL 1 DAY) AS new_customers
FROM buckets
WHERE EXISTS (SELECT 1 FROM lines)
