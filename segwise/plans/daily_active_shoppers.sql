-- Distinct shoppers, distinct orders and revenue per calendar day of order time.
SELECT CAST(order_time AS DATE) AS day,
       count(DISTINCT user_id) AS active_shoppers,
       count(DISTINCT order_id) AS orders,
       sum(coalesce(quantity, 0) * coalesce(final_unit_price, 0.0)) AS revenue
FROM order_lines
WHERE order_date IS NOT NULL AND user_id IS NOT NULL AND order_id IS NOT NULL AND order_time IS NOT NULL
GROUP BY 1
