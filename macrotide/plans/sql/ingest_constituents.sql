-- The members on each index's newest usable page.
-- uses: page_rows
SELECT ticker, company_name, sector, sub_industry, date_added, fetched_at AS ingested_at
FROM page_rows
QUALIFY rank() OVER (PARTITION BY list_name ORDER BY fetched_at DESC, page_id DESC) = 1
    AND ticker IS NOT NULL
