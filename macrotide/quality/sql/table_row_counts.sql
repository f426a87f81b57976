-- The number of rows of each input table.
SELECT 'economic_indicators' AS table_name, count(*) AS row_count FROM economic_indicators
UNION ALL SELECT 'stock_prices', count(*) FROM stock_prices
UNION ALL SELECT 'index_constituents', count(*) FROM index_constituents
UNION ALL SELECT 'symbol_universe', count(*) FROM symbol_universe
UNION ALL SELECT 'price_extracts', count(*) FROM price_extracts
UNION ALL SELECT 'macro_extracts', count(*) FROM macro_extracts
UNION ALL SELECT 'constituent_pages', count(*) FROM constituent_pages
UNION ALL SELECT 'run_logs', count(*) FROM run_logs
UNION ALL SELECT 'backup_manifest', count(*) FROM backup_manifest
