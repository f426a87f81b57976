-- Moving averages, the yearly high and recent volatility.
-- uses: daily_returns
SELECT ticker, price_date, close_price,
    if(row_number() OVER w >= 50, avg(close_price) OVER (w ROWS 49 PRECEDING), NULL) AS average_50,
    if(row_number() OVER w >= 200, avg(close_price) OVER (w ROWS 199 PRECEDING), NULL)
        AS average_200,
    if(row_number() OVER w >= 252, max(close_price) OVER (w ROWS 251 PRECEDING), NULL) AS high_252,
    if(row_number() OVER w >= 21, stddev_samp(daily_return_pct) OVER (w ROWS 20 PRECEDING), NULL)
        * sqrt(252) AS volatility_21
FROM daily_returns
WINDOW w AS (PARTITION BY ticker ORDER BY price_date)
