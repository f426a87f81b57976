-- Each step's reliability and running time per month.
SELECT date_trunc('month', run_date)::DATE AS month_start, task_name,
    count(*) AS attempts,
    count(*) FILTER (status = 'success') AS successes,
    count(*) FILTER (status = 'failure') AS failures,
    successes / attempts * 100 AS success_rate,
    coalesce(sum(rows_processed) FILTER (status = 'success'), 0)::BIGINT AS rows_processed,
    quantile_cont(seconds, 0.5) AS median_seconds,
    quantile_cont(seconds, 0.95) AS p95_seconds
FROM (
    SELECT DISTINCT *,
        CASE WHEN status = 'success' AND isfinite(duration_seconds) THEN duration_seconds END
            AS seconds
    FROM run_logs
)
GROUP BY month_start, task_name
