-- The annualized return for every combination of regime, sector and year.
-- uses: fct_stock_performance
SELECT
    grouping(economic_regime) = 1 AS all_regimes,
    grouping(sector) = 1 AS all_sectors,
    grouping(year) = 1 AS all_years,
    economic_regime, sector, year,
    count(*) AS trading_days,
    count(DISTINCT ticker) AS tickers,
    252 * avg(daily_return_pct) AS annualized_return
FROM fct_stock_performance
WHERE is_weekday
GROUP BY CUBE (economic_regime, sector, year)
HAVING count(*) > 0
