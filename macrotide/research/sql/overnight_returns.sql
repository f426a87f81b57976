-- Session, overnight and close-to-close returns by regime and sector.
-- uses: daily_returns
SELECT economic_regime, sector, count(*) AS trading_days,
    252 * avg(daily_return_pct) AS session_return,
    252 * avg((open_price - previous) / previous * 100) AS overnight_return,
    252 * avg((close_price - previous) / previous * 100) AS close_to_close_return
FROM (
    SELECT *, lag(close_price) OVER (PARTITION BY ticker ORDER BY price_date) AS previous
    FROM daily_returns
)
WHERE previous IS NOT NULL AND economic_regime IS NOT NULL
GROUP BY economic_regime, sector
