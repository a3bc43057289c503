-- ln(1 + v) of each shopper's LRFM.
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
)
SELECT customer_id, ln(1 + length) AS log_length, ln(1 + recency) AS log_recency,
       ln(1 + frequency) AS log_frequency, ln(1 + monetary) AS log_monetary
FROM lrfm
