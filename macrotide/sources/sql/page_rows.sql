-- The data rows of every usable members page, also those without a symbol.
-- uses: extract_html_table
WITH cells AS (
    SELECT page_id, row_no,
        first(cell ORDER BY column_no) FILTER (header = 'Symbol') AS symbol,
        first(cell ORDER BY column_no) FILTER (header = 'Security') AS company_name,
        first(cell ORDER BY column_no) FILTER (header = 'GICS Sector') AS sector,
        first(cell ORDER BY column_no) FILTER (header = 'GICS Sub-Industry') AS sub_industry,
        first(cell ORDER BY column_no) FILTER (header = 'Date added') AS added
    FROM extract_html_table
    WHERE header IN ('Symbol', 'Security', 'GICS Sector', 'GICS Sub-Industry', 'Date added')
    GROUP BY page_id, row_no
    HAVING count(DISTINCT header) = 5
)
SELECT page_id, list_name, fetched_at, row_no,
    upper(symbol) AS ticker, company_name, sector, sub_industry,
    CASE
        WHEN regexp_full_match(added, '\d{4}-\d{2}-\d{2}') THEN try_cast(added AS DATE)
        WHEN regexp_full_match(added, '[A-Za-z]+ \d{1,2}, \d{4}')
            THEN try_strptime(added, '%B %d, %Y')::DATE
    END AS date_added
FROM cells JOIN constituent_pages USING (page_id)
