-- Returns above the market around a company's joining the index.
-- uses: daily_returns
WITH days AS (
    SELECT ticker, price_date,
        daily_return_pct - avg(daily_return_pct) OVER (PARTITION BY price_date) AS excess,
        row_number() OVER (PARTITION BY ticker ORDER BY price_date) AS bar_no
    FROM daily_returns
),
events AS (
    SELECT ticker, min(bar_no) AS event_no
    FROM days
    JOIN (SELECT ticker, min(date_added) AS joined_on FROM stage_constituents GROUP BY ALL)
        USING (ticker)
    WHERE price_date >= joined_on
    GROUP BY ticker
    HAVING event_no > 1
)
SELECT bar_no - event_no AS day_offset, count(*) AS tickers, avg(excess) AS mean_excess_pct,
    sum(avg(excess)) OVER (ORDER BY day_offset) AS cumulative_excess_pct
FROM days JOIN events USING (ticker)
WHERE day_offset BETWEEN -20 AND 20
GROUP BY day_offset
