-- The tickers whose sets of rows differ between the stored and the newest members.
-- uses: stage_constituents, ingest_constituents
WITH sides AS (
    SELECT ticker, is_new, min(sector) AS sector, min(company_name) AS name,
        list_sort(list(DISTINCT (company_name, sector, sub_industry, date_added))) AS row_set
    FROM (
        SELECT *, false AS is_new FROM stage_constituents
        UNION ALL BY NAME
        SELECT *, true AS is_new FROM ingest_constituents
    )
    GROUP BY ticker, is_new
)
SELECT ticker,
    CASE
        WHEN o.row_set IS NULL THEN 'added'
        WHEN n.row_set IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_type,
    o.sector AS old_sector, n.sector AS new_sector, o.name AS old_name, n.name AS new_name
FROM (FROM sides WHERE NOT is_new) o
FULL JOIN (FROM sides WHERE is_new) n USING (ticker)
WHERE o.row_set IS DISTINCT FROM n.row_set
