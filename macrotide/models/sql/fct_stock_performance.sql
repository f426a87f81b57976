-- Every staged bar with its measures and its dimensions' attributes.
-- uses: stage_prices, dim_tickers, dim_dates, dim_economic_regime
SELECT
    md5(coalesce(bar.ticker, '_null_') || '-' || price_date) AS performance_id,
    bar.*,
    (close_price - open_price)::VARCHAR::DECIMAL(18, 4)::DOUBLE AS daily_pnl,
    ((close_price - open_price) / nullif(open_price, 0) * 100)::VARCHAR::DECIMAL(18, 4)::DOUBLE
        AS daily_return_pct,
    (high_price - low_price)::VARCHAR::DECIMAL(18, 4)::DOUBLE AS daily_range,
    ticker_id, sector, company_name,
    date_id, year, dim_dates.month, quarter, is_weekday,
    regime_id, economic_regime
FROM stage_prices bar
LEFT JOIN dim_tickers USING (ticker)
LEFT JOIN dim_dates ON full_date = price_date
LEFT JOIN dim_economic_regime ON dim_economic_regime.month = date_trunc('month', price_date)
