-- Sold lines (quantity and final price above 0) with their line total.
SELECT order_id, user_id, sku_id, order_date, order_time, quantity, final_unit_price,
       CAST(quantity * final_unit_price AS DOUBLE) AS line_total
FROM order_lines
WHERE quantity > 0 AND final_unit_price > 0
