-- Whether each saved page is usable, and if not, why.
-- uses: table_texts
WITH shapes AS (
    SELECT page_id, max(row_no) AS last_row, list(text) FILTER (row_no = 0) AS headers
    FROM table_texts
    GROUP BY page_id
),
pages AS (
    SELECT *, [
        wanted
        FOR wanted IN ['Symbol', 'Security', 'GICS Sector', 'GICS Sub-Industry', 'Date added']
        IF NOT list_contains(headers, wanted)
    ] AS missing
    FROM constituent_pages LEFT JOIN shapes USING (page_id)
)
SELECT page_id, list_name, fetched_at,
    CASE
        WHEN last_row IS NULL THEN 'no_table'
        WHEN len(missing) > 0 THEN 'missing_headers'
        WHEN last_row = 0 THEN 'no_rows'
        ELSE 'usable'
    END AS verdict,
    coalesce(last_row, 0) AS data_rows,
    nullif(array_to_string(missing, ', '), '') AS missing_headers
FROM pages
