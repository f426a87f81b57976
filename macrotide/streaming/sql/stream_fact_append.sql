-- A drained stream holds what a full build would.
-- uses: fct_stock_performance
SELECT * FROM fct_stock_performance
