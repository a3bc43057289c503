-- Earliest order time per shopper over every prepared line with an order time.
SELECT user_id, min(order_time) AS first_seen
FROM order_lines
WHERE order_date IS NOT NULL AND user_id IS NOT NULL AND order_id IS NOT NULL AND order_time IS NOT NULL
GROUP BY user_id
