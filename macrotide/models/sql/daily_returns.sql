-- One usable bar per symbol and trading day, with its return, sector and regime.
-- uses: latest_prices, stage_constituents, dim_economic_regime
WITH sectors AS (
    SELECT DISTINCT ON (ticker) ticker, sector, sub_industry
    FROM stage_constituents
    ORDER BY ticker, sector NULLS LAST, sub_industry NULLS LAST
)
SELECT ticker, price_date, open_price, high_price, low_price, close_price, volume,
    ((close_price - open_price) / open_price * 100)::VARCHAR::DECIMAL(18, 4)::DOUBLE
        AS daily_return_pct,
    sector, sub_industry, economic_regime
FROM latest_prices
LEFT JOIN sectors USING (ticker)
LEFT JOIN dim_economic_regime ON month = date_trunc('month', price_date)
WHERE isodow(price_date) <= 5 AND price_date < DATE '2026-12-31'
    AND open_price > 0 AND close_price > 0
