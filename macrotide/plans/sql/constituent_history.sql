-- Each run of consecutive pages of an index that describe a member alike.
-- uses: page_rows
WITH counted AS (
    SELECT
        max(page_id) AS page_id,
        row_number() OVER by_time AS page_no,
        lead(fetched_at) OVER by_time AS next_fetched_at
    FROM page_rows
    GROUP BY list_name, fetched_at
    WINDOW by_time AS (PARTITION BY list_name ORDER BY fetched_at)
),
sightings AS (
    SELECT *
    FROM page_rows JOIN counted USING (page_id)
    WHERE ticker IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY page_id, ticker ORDER BY row_no) = 1
),
runs AS (
    SELECT *, page_no - row_number() OVER (
        PARTITION BY list_name, ticker, company_name, sector, sub_industry ORDER BY page_no
    ) AS run
    FROM sightings
)
SELECT list_name, ticker,
    min(fetched_at) AS valid_from,
    last(next_fetched_at ORDER BY page_no) AS valid_to,
    company_name, sector, sub_industry,
    valid_to IS NULL AS is_current
FROM runs
GROUP BY list_name, ticker, company_name, sector, sub_industry, run
