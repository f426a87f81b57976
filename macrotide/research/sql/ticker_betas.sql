-- Each symbol's regression on the market under each regime.
-- uses: daily_returns
WITH days AS (
    SELECT ticker, economic_regime, daily_return_pct AS y,
        avg(daily_return_pct::DECIMAL(18, 4)) OVER (PARTITION BY price_date) AS x
    FROM daily_returns
)
SELECT ticker, economic_regime, count(*) AS trading_days,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
    if(min(x) < max(x), 252 * regr_intercept(y, x), NULL) AS annualized_alpha,
    if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM days
WHERE economic_regime IS NOT NULL
GROUP BY ticker, economic_regime
HAVING count(*) >= 30
