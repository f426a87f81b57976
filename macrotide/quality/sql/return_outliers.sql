-- Returns more than five scaled median deviations from their symbol's median.
-- uses: daily_returns
WITH centres AS (
    SELECT ticker, median(daily_return_pct) AS median_return FROM daily_returns GROUP BY ticker
),
spreads AS (
    SELECT ticker, median_return, median(abs(daily_return_pct - median_return)) AS median_deviation
    FROM daily_returns JOIN centres USING (ticker)
    GROUP BY ALL
)
SELECT ticker, price_date, daily_return_pct, median_return, median_deviation,
    (daily_return_pct - median_return) / (1.4826 * median_deviation) AS score
FROM daily_returns JOIN spreads USING (ticker)
WHERE median_deviation > 0 AND abs(score) > 5
