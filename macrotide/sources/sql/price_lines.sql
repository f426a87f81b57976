-- Every data line of the price downloads with its verdict, and one row per refused download.
-- uses: expand_universe
WITH lines AS (
    SELECT extract_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT extract_id, regexp_split_to_array(body, '\r?\n') AS parts FROM price_extracts)
),
records AS (
    SELECT *, [
        regexp_replace(field, '^"(.*)"$', '\1')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM lines
),
headers AS (
    SELECT
        extract_id,
        [lower(regexp_replace(cell, '^\(''([^'']*)'',.*\)$', '\1')) FOR cell IN fields] AS names
    FROM records
    WHERE line_no = 1
),
downloads AS (
    SELECT extract_id, ticker, fetched_at AS ingested_at, names,
        CASE
            WHEN ticker NOT IN (SELECT ticker FROM expand_universe) THEN 'not_in_universe'
            WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN [
                len([name FOR name IN names IF name = wanted])
                FOR wanted IN ['date', 'open', 'high', 'low', 'close', 'volume']
            ] <> [1, 1, 1, 1, 1, 1] THEN 'bad_header'
        END AS refusal
    FROM price_extracts LEFT JOIN headers USING (extract_id)
),
texts AS (
    SELECT *,
        fields[list_position(names, 'date')] AS day,
        [
            nullif(nullif(fields[list_position(names, name)], ''), 'NaN')
            FOR name IN ['open', 'high', 'low', 'close', 'volume']
        ] AS numbers
    FROM downloads JOIN records USING (extract_id)
    WHERE refusal IS NULL AND line_no > 1 AND line <> ''
)
SELECT extract_id, line_no, ticker, line, ingested_at,
    try_cast(day AS DATE) AS date,
    try_cast(numbers[1] AS DOUBLE) AS open,
    try_cast(numbers[2] AS DOUBLE) AS high,
    try_cast(numbers[3] AS DOUBLE) AS low,
    try_cast(numbers[4] AS DOUBLE) AS close,
    try_cast(numbers[5] AS BIGINT) AS volume,
    CASE
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN date IS NULL OR year(date) < 1 OR NOT regexp_full_match(day, '\d{4}-\d{2}-\d{2}')
            THEN 'bad_date'
        WHEN len([
            text FOR text IN numbers[1:4]
            IF NOT regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                OR NOT isfinite(try_cast(text AS DOUBLE))
        ]) > 0 THEN 'bad_number'
        WHEN numbers[5] IS NOT NULL
            AND (volume IS NULL OR NOT regexp_full_match(numbers[5], '[+-]?\d+')) THEN 'bad_number'
        WHEN date < DATE '2010-01-01' THEN 'before_start'
        WHEN coalesce(close, 0) <= 0 THEN 'no_close'
    END AS reason
FROM texts
UNION ALL BY NAME
SELECT extract_id, 0 AS line_no, ticker, refusal AS reason
FROM downloads
WHERE refusal IS NOT NULL
