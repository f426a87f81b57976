-- Each step's outcomes per UTC hour.
SELECT to_timestamp(epoch_us(logged_at) // 3600000000 * 3600) AS window_start, task_name,
    count(*) AS attempts,
    count(*) FILTER (status = 'success') AS successes,
    count(*) FILTER (status = 'failure') AS failures,
    successes / attempts * 100 AS success_rate,
    failures >= 3 AS alert
FROM (SELECT DISTINCT * FROM run_logs)
GROUP BY window_start, task_name
