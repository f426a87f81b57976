-- An equal-weight daily index per sector.
-- uses: daily_returns
SELECT sector, price_date, count(*) AS tickers,
    count(*) FILTER (daily_return_pct > 0) AS advancers,
    count(*) FILTER (daily_return_pct < 0) AS decliners,
    avg(daily_return_pct::DECIMAL(18, 4)) AS sector_return_pct,
    100 * product(1 + sector_return_pct / 100) OVER (PARTITION BY sector ORDER BY price_date)
        AS index_level
FROM daily_returns
WHERE sector IS NOT NULL
GROUP BY sector, price_date
