-- Per symbol and fetch day, its downloads and how many of their rows are loaded and rejected.
-- uses: price_lines
SELECT e.ticker, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date,
    count(DISTINCT extract_id) AS extracts,
    count(line_no) FILTER (reason IS NULL) AS backup_rows,
    count(line_no) FILTER (reason IS NULL) AS loaded_rows,
    count(*) FILTER (line_no = 0) AS refused_extracts,
    count(reason) FILTER (line_no > 0) AS rejected_lines
FROM price_extracts e LEFT JOIN price_lines USING (extract_id)
GROUP BY ALL
