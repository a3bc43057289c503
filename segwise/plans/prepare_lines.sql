-- Lenient activity view: null quantity or price read as 0, revenue may be 0 or negative.
SELECT order_id, user_id, order_date, order_time,
       CAST(coalesce(quantity, 0) AS INTEGER) AS quantity,
       coalesce(final_unit_price, 0.0) AS final_unit_price,
       coalesce(quantity, 0) * coalesce(final_unit_price, 0.0) AS revenue
FROM order_lines
WHERE order_date IS NOT NULL AND user_id IS NOT NULL AND order_id IS NOT NULL
