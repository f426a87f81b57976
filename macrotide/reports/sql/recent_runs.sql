-- The latest 50 rows of the audit log.
SELECT run_date, task_name, status, rows_processed, error_message,
    try_cast(duration_seconds::VARCHAR AS DECIMAL(18, 2))::DOUBLE AS duration_seconds
FROM run_logs
ORDER BY logged_at DESC, run_id
LIMIT 50
