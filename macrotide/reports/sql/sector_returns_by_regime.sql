-- Each sector's annualized return under each regime.
-- uses: fct_stock_performance
SELECT economic_regime, sector,
    round(252 * avg(daily_return_pct), 2) AS annualized_return,
    count(*) AS trading_days
FROM fct_stock_performance
WHERE is_weekday AND economic_regime IS NOT NULL
GROUP BY ALL
