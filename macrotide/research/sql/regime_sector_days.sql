-- The sectors' daily returns in months that have a regime.
-- uses: sector_index_levels
SELECT economic_regime, fed_funds_rate, sector, price_date, sector_return_pct
FROM sector_index_levels JOIN dim_economic_regime ON month = date_trunc('month', price_date)
