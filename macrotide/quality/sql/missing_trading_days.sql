-- Each run of market days inside a symbol's history on which it has no bar.
-- uses: latest_prices
WITH bars AS (
    SELECT ticker, price_date FROM latest_prices WHERE isodow(price_date) <= 5
),
market_days AS (
    SELECT price_date, row_number() OVER (ORDER BY price_date) AS day_no
    FROM bars
    GROUP BY price_date
),
spans AS (
    SELECT ticker, min(price_date) AS first_day, max(price_date) AS last_day FROM bars GROUP BY ALL
),
missing AS (
    SELECT ticker, price_date,
        day_no - row_number() OVER (PARTITION BY ticker ORDER BY day_no) AS gap
    FROM spans
    JOIN market_days ON price_date BETWEEN first_day AND last_day
    ANTI JOIN bars USING (ticker, price_date)
)
SELECT ticker, min(price_date) AS gap_start, max(price_date) AS gap_end, count(*) AS missing_days
FROM missing
GROUP BY ticker, gap
