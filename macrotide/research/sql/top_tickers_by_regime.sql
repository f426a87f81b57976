-- The five best symbols of each sector under each regime.
-- uses: daily_returns
SELECT economic_regime, sector,
    row_number() OVER (
        PARTITION BY economic_regime, sector
        ORDER BY avg(daily_return_pct::DECIMAL(18, 4)) DESC, ticker
    ) AS return_rank,
    ticker, 252 * avg(daily_return_pct) AS annualized_return, count(*) AS trading_days
FROM daily_returns
WHERE economic_regime IS NOT NULL AND sector IS NOT NULL
GROUP BY economic_regime, sector, ticker
HAVING count(*) >= 20
QUALIFY return_rank <= 5
