-- Each run of consecutive failures of one step.
WITH outcomes AS (
    SELECT *,
        count(*) FILTER (status = 'success') OVER by_time AS successes_so_far,
        lead(logged_at) OVER by_time AS next_logged_at
    FROM (SELECT DISTINCT * FROM run_logs WHERE status IN ('success', 'failure'))
    WINDOW by_time AS (PARTITION BY task_name ORDER BY logged_at, run_id)
)
SELECT task_name,
    first(run_id ORDER BY logged_at, run_id) AS first_run_id,
    min(logged_at) AS started_at,
    first(coalesce(error_message, '') ORDER BY logged_at, run_id) AS first_error,
    count(*) AS failures,
    last(next_logged_at ORDER BY logged_at, run_id) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS recovery_seconds
FROM outcomes
WHERE status = 'failure'
GROUP BY task_name, successes_so_far
