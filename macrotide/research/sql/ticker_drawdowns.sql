-- Each symbol's worst fall from an earlier high.
-- uses: daily_returns
WITH peaks AS (
    SELECT ticker, price_date,
        max(close_price) OVER (PARTITION BY ticker ORDER BY price_date) AS peak,
        (close_price - peak) / peak * 100 AS drawdown
    FROM daily_returns
),
troughs AS (
    SELECT DISTINCT ON (ticker) * FROM peaks ORDER BY ticker, drawdown, price_date
)
SELECT ticker, drawdown AS max_drawdown_pct,
    min(bar.price_date) FILTER (drawdown < 0 AND close_price = peak) AS peak_date,
    min(t.price_date) FILTER (drawdown < 0) AS trough_date,
    min(bar.price_date)
        FILTER (drawdown < 0 AND close_price >= peak AND bar.price_date > t.price_date)
        AS recovery_date
FROM troughs t JOIN daily_returns bar USING (ticker)
GROUP BY ticker, drawdown
