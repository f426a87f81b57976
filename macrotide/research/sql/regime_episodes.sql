-- Unbroken spells of one regime and the market's return in each.
-- uses: daily_returns
WITH episodes AS (
    SELECT min(month) AS start_month, max(month) AS end_month, economic_regime, count(*) AS months
    FROM (
        SELECT *, year(month) * 12 + month(month)
            - row_number() OVER (PARTITION BY economic_regime ORDER BY month) AS run
        FROM dim_economic_regime
        WHERE month IS NOT NULL
    )
    GROUP BY economic_regime, run
)
SELECT e.*, following.economic_regime AS next_regime,
    count(price_date) AS trading_days, 252 * avg(daily_return_pct) AS annualized_return
FROM episodes e
LEFT JOIN dim_economic_regime following ON following.month = end_month + INTERVAL 1 MONTH
LEFT JOIN daily_returns ON price_date BETWEEN start_month AND last_day(end_month)
GROUP BY ALL
