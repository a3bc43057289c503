-- The mismatching lines with expected price and difference.
SELECT order_id, sku_id, user_id, original_unit_price, final_unit_price,
       original_unit_price - direct_discount_per_unit - quantity_discount_per_unit - bundle_discount_per_unit - coupon_discount_per_unit AS expected_price,
       final_unit_price - (original_unit_price - direct_discount_per_unit - quantity_discount_per_unit - bundle_discount_per_unit - coupon_discount_per_unit) AS difference
FROM order_lines WHERE original_unit_price IS NOT NULL AND direct_discount_per_unit IS NOT NULL AND quantity_discount_per_unit IS NOT NULL AND bundle_discount_per_unit IS NOT NULL AND coupon_discount_per_unit IS NOT NULL AND final_unit_price IS NOT NULL AND abs(final_unit_price - (original_unit_price - direct_discount_per_unit - quantity_discount_per_unit - bundle_discount_per_unit - coupon_discount_per_unit)) > 0.01
