-- Mean and population standard deviation of each log feature.
WITH b AS (
  SELECT user_id, order_id, order_date, quantity * final_unit_price AS line_total FROM order_lines
  WHERE quantity > 0 AND final_unit_price > 0 AND user_id IS NOT NULL AND order_date IS NOT NULL
), ref AS (SELECT max(order_date) + 1 AS r FROM b),
lrfm AS (
  SELECT user_id AS customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
         CAST(max(order_date) - min(order_date) AS BIGINT) AS length,
         CAST((SELECT r FROM ref) - max(order_date) AS BIGINT) AS recency,
         count(DISTINCT order_id) AS frequency, sum(line_total) AS monetary
  FROM b GROUP BY user_id
), f AS (
  SELECT ln(1 + length) AS l, ln(1 + recency) AS r, ln(1 + frequency) AS q, ln(1 + monetary) AS m FROM lrfm
)
SELECT 'L' AS feature, avg(l) AS mean, stddev_pop(l) AS std FROM f
UNION ALL SELECT 'R', avg(r), stddev_pop(r) FROM f
UNION ALL SELECT 'F', avg(q), stddev_pop(q) FROM f
UNION ALL SELECT 'M', avg(m), stddev_pop(m) FROM f
