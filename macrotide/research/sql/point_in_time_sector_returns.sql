-- Yearly sector returns by the membership in force on each day.
-- uses: daily_returns, constituent_history
WITH matched AS (
    SELECT bar.ticker, price_date, daily_return_pct, bar.sector AS sector_today, stay.sector
    FROM daily_returns bar JOIN constituent_history stay ON stay.ticker = bar.ticker
    WHERE epoch_us(valid_from) <= epoch_us(price_date::TIMESTAMP)
        AND (valid_to IS NULL OR epoch_us(valid_to) > epoch_us(price_date::TIMESTAMP))
    QUALIFY row_number() OVER (PARTITION BY bar.ticker, price_date ORDER BY list_name) = 1
)
SELECT year(price_date) AS year, sector, 252 * avg(daily_return_pct) AS annualized_return,
    count(*) AS trading_days, count(DISTINCT ticker) AS tickers,
    count(*) FILTER (sector_today IS DISTINCT FROM sector) AS reassigned_days
FROM matched
WHERE sector IS NOT NULL
GROUP BY year, sector
