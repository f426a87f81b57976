-- The usable lines of the macro downloads.
-- uses: macro_lines
SELECT series_id, date, value, ingested_at
FROM macro_lines
