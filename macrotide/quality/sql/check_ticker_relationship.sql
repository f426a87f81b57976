-- Traded symbols that the company dimension lacks.
-- uses: stage_prices, dim_tickers
SELECT ticker, count(*) AS orphan_rows, min(price_date) AS first_date, max(price_date) AS last_date
FROM stage_prices ANTI JOIN dim_tickers USING (ticker)
WHERE ticker IS NOT NULL
GROUP BY ticker
