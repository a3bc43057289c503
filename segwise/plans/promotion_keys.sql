-- Promotion keys named in each stored recommendation, in rule order.
WITH t AS (SELECT result_id, lower(recommendation) AS r FROM scoring_log WHERE recommendation IS NOT NULL), k AS (
  SELECT result_id, 1 AS rule, 'kupon' AS promo_key FROM t WHERE contains(r, 'kupon') OR contains(r, 'voucher')
  UNION ALL SELECT result_id, 2, 'cashback' FROM t WHERE contains(r, 'cashback')
  UNION ALL SELECT result_id, 3, 'bogo' FROM t WHERE contains(r, 'buy one get one') OR contains(r, 'bogo')
  UNION ALL SELECT result_id, 4, 'price_off' FROM t WHERE contains(r, 'price off')
  UNION ALL SELECT result_id, 5, 'bonus_packs' FROM t WHERE contains(r, 'bonus packs')
  UNION ALL SELECT result_id, 6, 'sampling' FROM t WHERE contains(r, 'sampling'))
SELECT result_id, promo_key, CAST(row_number() OVER (PARTITION BY result_id ORDER BY rule) AS INTEGER) AS ordinal FROM k
