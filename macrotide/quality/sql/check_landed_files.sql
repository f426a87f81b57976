-- Whether each day of the audit log has each feed's backup.
WITH expected AS (
    SELECT run_date, feed,
        if(feed = 'stocks', 'stocks/all_tickers', 'fred/' || feed) || '/' || run_date || '.csv'
            AS path
    FROM (
        SELECT run_date, unnest(['FEDFUNDS', 'CPIAUCSL', 'GDP', 'UNRATE', 'stocks']) AS feed
        FROM (SELECT DISTINCT run_date FROM run_logs)
    )
)
SELECT run_date, feed, path, size_bytes IS NOT NULL AS landed, size_bytes, written_at
FROM expected LEFT JOIN backup_manifest USING (path)
