-- Each load that changed a bar's close.
-- uses: clean_prices
WITH loads AS (
    SELECT ticker, price_date, ingested_at, max(close_price) AS close_price
    FROM clean_prices
    WHERE ticker IS NOT NULL
    GROUP BY ALL
)
SELECT ticker, price_date, ingested_at,
    lag(close_price) OVER (PARTITION BY ticker, price_date ORDER BY ingested_at) AS previous_close,
    close_price,
    (close_price - previous_close) / nullif(previous_close, 0) * 100 AS change_pct
FROM loads
QUALIFY close_price <> previous_close
