-- Each sector's annualized return in each year.
-- uses: fct_stock_performance
SELECT year, sector, round(252 * avg(daily_return_pct), 2) AS annualized_return
FROM fct_stock_performance
WHERE is_weekday AND sector IS NOT NULL
GROUP BY ALL
