-- The cells of each page's first table, named by its header.
-- uses: table_texts
SELECT r.page_id, r.row_no, h.column_no, h.text AS header, c.text AS cell
FROM (SELECT DISTINCT page_id, row_no FROM table_texts WHERE row_no > 0) r
JOIN table_texts h ON h.page_id = r.page_id AND h.row_no = 0 AND h.column_no IS NOT NULL
LEFT JOIN table_texts c
    ON c.page_id = r.page_id AND c.row_no = r.row_no AND c.column_no = h.column_no
