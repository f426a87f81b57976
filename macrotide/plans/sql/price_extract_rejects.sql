-- The downloads and lines that the price load discards.
-- uses: price_lines
SELECT extract_id, line_no, ticker, reason, line
FROM price_lines
WHERE reason IS NOT NULL
