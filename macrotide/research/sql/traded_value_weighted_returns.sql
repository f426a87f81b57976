-- Each sector's yearly return weighted by money traded.
-- uses: daily_returns
WITH days AS (
    SELECT *, year(price_date) AS year, close_price * volume AS weight,
        sum(weight) OVER (PARTITION BY year, ticker) AS ticker_weight
    FROM daily_returns
    WHERE sector IS NOT NULL AND volume > 0
)
SELECT year, sector, count(DISTINCT ticker) AS tickers, sum(weight) AS traded_value,
    252 * sum(weight * daily_return_pct) / sum(weight) AS weighted_return,
    max(ticker_weight) / sum(weight) * 100 AS largest_share_pct
FROM days
GROUP BY year, sector
