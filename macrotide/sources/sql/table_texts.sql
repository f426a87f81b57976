-- The text of each cell of each page's first table. Row 0 is the header; a row may have no cell.
WITH tables AS (
    SELECT page_id, regexp_extract_all(
        regexp_extract(
            regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<table\b[^>]*>(.*?)</table', 1
        ),
        '(?is)<tr\b[^>]*>(.*?)</tr', 1
    ) AS table_rows
    FROM constituent_pages
),
numbered AS (
    SELECT
        page_id,
        generate_subscripts(table_rows, 1) - 1 AS row_no,
        regexp_extract_all(unnest(table_rows), '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]', 1) AS cells
    FROM tables
),
tokens AS (
    SELECT page_id, row_no, generate_subscripts(cells, 1) AS column_no,
        regexp_extract_all(
            regexp_replace(unnest(cells), '<[^>]*>', '', 'g'), '&#?\w+;|&|[^&]+'
        ) AS pieces
    FROM numbered
),
decoded AS (
    SELECT page_id, row_no, column_no, array_to_string([
        CASE
            WHEN regexp_full_match(piece, '&#\d+;') THEN chr(piece[3:-2]::INTEGER)
            WHEN regexp_full_match(piece, '(?i)&#x[0-9a-f]+;')
                THEN chr(('0x' || piece[4:-2])::INTEGER)
            WHEN piece = '&amp;' THEN '&'
            WHEN piece = '&lt;' THEN '<'
            WHEN piece = '&gt;' THEN '>'
            WHEN piece = '&quot;' THEN '"'
            WHEN piece = '&apos;' THEN ''''
            WHEN piece = '&nbsp;' THEN ' '
            ELSE piece
        END
        FOR piece IN pieces
    ], '') AS text
    FROM tokens
)
SELECT page_id, row_no, column_no,
    nullif(trim(regexp_replace(text, '[\s\v\x85\pZ]+', ' ', 'g')), '') AS text
FROM numbered LEFT JOIN decoded USING (page_id, row_no)
