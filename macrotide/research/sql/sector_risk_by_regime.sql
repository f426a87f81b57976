-- Return and risk of each sector under each regime.
-- uses: regime_sector_days
SELECT economic_regime, sector, count(*) AS days,
    252 * avg(sector_return_pct) AS annualized_return,
    sqrt(252) * stddev_samp(sector_return_pct) AS annualized_volatility,
    min(sector_return_pct) AS worst_day_pct,
    avg(fed_funds_rate) AS risk_free_rate,
    CASE
        WHEN annualized_volatility >= 1e-9
        THEN (annualized_return - risk_free_rate) / annualized_volatility
    END AS sharpe_ratio
FROM regime_sector_days
GROUP BY economic_regime, sector
