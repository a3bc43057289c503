-- Day-over-day percent change of distinct daily shoppers.
WITH daily AS (
  SELECT CAST(order_time AS DATE) AS day, count(DISTINCT user_id) AS active_shoppers
  FROM order_lines WHERE order_date IS NOT NULL AND user_id IS NOT NULL AND order_id IS NOT NULL AND order_time IS NOT NULL GROUP BY 1
), lagged AS (
  SELECT day, active_shoppers, lag(active_shoppers) OVER (ORDER BY day) AS prev FROM daily
)
SELECT day, active_shoppers,
       CASE WHEN prev IS NULL THEN NULL
            WHEN prev = 0 THEN CASE WHEN active_shoppers > 0 THEN 100.0 ELSE 0.0 END
            ELSE round((active_shoppers - prev) * 100.0 / prev, 2) END AS pct_change
FROM lagged
