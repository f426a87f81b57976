-- Each fact row once per checked column that is null in it.
-- uses: fct_stock_performance
SELECT *
FROM (
    SELECT unnest([
        if(performance_id IS NULL, 'performance_id', NULL),
        if(ticker IS NULL, 'ticker', NULL),
        if(price_date IS NULL, 'price_date', NULL),
        if(close_price IS NULL, 'close_price', NULL),
        if(sector IS NULL, 'sector', NULL),
        if(ticker_id IS NULL, 'ticker_id', NULL)
    ]) AS column_name, performance_id, ticker, price_date, close_price
    FROM fct_stock_performance
)
WHERE column_name IS NOT NULL
