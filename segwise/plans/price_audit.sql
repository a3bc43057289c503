-- All lines and lines whose final price is off list price minus discounts by more than a cent.
SELECT count(*) AS total_lines, count(*) FILTER (WHERE original_unit_price IS NOT NULL AND direct_discount_per_unit IS NOT NULL AND quantity_discount_per_unit IS NOT NULL AND bundle_discount_per_unit IS NOT NULL AND coupon_discount_per_unit IS NOT NULL AND final_unit_price IS NOT NULL AND abs(final_unit_price - (original_unit_price - direct_discount_per_unit - quantity_discount_per_unit - bundle_discount_per_unit - coupon_discount_per_unit)) > 0.01) AS mismatched_lines FROM order_lines
