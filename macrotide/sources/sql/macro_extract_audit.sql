-- The lines of each macro download, and how many of them are loaded.
-- uses: macro_lines
SELECT extract_id, series_id, fetched_at,
    coalesce(len([line FOR line IN regexp_split_to_array(body, '\r?\n')[2:] IF line <> '']), 0)
        AS data_lines,
    coalesce(kept, 0) AS rows_loaded,
    last_date
FROM macro_extracts
LEFT JOIN (
    SELECT extract_id, count(*) AS kept, max(date) AS last_date FROM macro_lines GROUP BY ALL
) USING (extract_id)
