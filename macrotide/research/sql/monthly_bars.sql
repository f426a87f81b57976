-- Daily bars resampled to months.
-- uses: latest_prices
WITH months AS (
    SELECT ticker, date_trunc('month', price_date)::DATE AS month_start,
        count(*) AS bars,
        first(open_price ORDER BY price_date) FILTER (open_price IS NOT NULL) AS open_price,
        max(high_price) AS high_price,
        min(low_price) AS low_price,
        last(close_price ORDER BY price_date) AS close_price,
        sum(volume)::BIGINT AS volume
    FROM latest_prices
    GROUP BY ALL
)
SELECT m.*, (m.close_price - p.close_price) / nullif(p.close_price, 0) * 100 AS monthly_return_pct
FROM months m
LEFT JOIN months p ON p.ticker = m.ticker AND p.month_start = m.month_start - INTERVAL 1 MONTH
