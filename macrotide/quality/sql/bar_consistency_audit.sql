-- Each staged bar once per rule that it breaks.
-- uses: stage_prices
SELECT 'missing_field' AS rule_name, * FROM stage_prices
WHERE open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR volume IS NULL
UNION ALL
SELECT 'non_positive_price', * FROM stage_prices
WHERE open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0
UNION ALL
SELECT 'high_below_low', * FROM stage_prices WHERE high_price < low_price
UNION ALL
SELECT 'outside_range', * FROM stage_prices
WHERE open_price > high_price OR close_price > high_price
    OR open_price < low_price OR close_price < low_price
UNION ALL
SELECT 'negative_volume', * FROM stage_prices WHERE volume < 0
UNION ALL
SELECT 'weekend', * FROM stage_prices WHERE isodow(price_date) > 5
