-- Shoppers whose first ever purchase falls on each day.
WITH seen AS (
  SELECT user_id, min(order_time) AS first_seen FROM order_lines
  WHERE order_date IS NOT NULL AND user_id IS NOT NULL AND order_id IS NOT NULL AND order_time IS NOT NULL GROUP BY user_id
)
SELECT CAST(first_seen AS DATE) AS day, count(*) AS new_customers FROM seen GROUP BY 1
