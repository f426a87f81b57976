-- The usable lines of the macro downloads, with the download that each came from.
WITH split AS (
    SELECT *, string_split(line, ',') AS fields
    FROM (SELECT *, unnest(regexp_split_to_array(body, '\r?\n')[2:]) AS line FROM macro_extracts)
    WHERE series_id IN ('FEDFUNDS', 'CPIAUCSL', 'GDP', 'UNRATE')
)
SELECT
    extract_id,
    series_id,
    try_cast(fields[1] AS DATE) AS date,
    try_cast(fields[2] AS DOUBLE) AS value,
    fetched_at AS ingested_at
FROM split
WHERE len(fields) = 2
    AND regexp_full_match(fields[1], '\d{4}-\d{2}-\d{2}')
    AND regexp_full_match(fields[2], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND date >= DATE '2010-01-01'
    AND isfinite(value)
