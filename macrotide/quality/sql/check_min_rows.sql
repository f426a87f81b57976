-- Each raw table's row count against its floor.
SELECT table_name, row_count, floor::BIGINT AS min_rows, row_count >= floor AS passed
FROM (
    VALUES
        ('economic_indicators', (SELECT count(*) FROM economic_indicators), 600),
        ('stock_prices', (SELECT count(*) FROM stock_prices), 200000),
        ('index_constituents', (SELECT count(*) FROM index_constituents), 500)
) AS counts (table_name, row_count, floor)
