-- Each run of five or more bars with one close.
-- uses: latest_prices
WITH runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY ticker ORDER BY price_date)
            - row_number() OVER (PARTITION BY ticker, close_price ORDER BY price_date) AS run
    FROM latest_prices
)
SELECT ticker, min(price_date) AS run_start, max(price_date) AS run_end, count(*) AS bars,
    close_price, count(*) FILTER (volume = 0) AS zero_volume_bars
FROM runs
GROUP BY ticker, close_price, run
HAVING count(*) >= 5
