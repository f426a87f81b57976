-- The share of successes among the latest 50 rows of the audit log.
-- uses: recent_runs
SELECT
    count(*) AS runs,
    count(*) FILTER (status = 'success') AS successes,
    successes / runs * 100 AS success_rate,
    printf('%.1f%%', success_rate) AS success_label
FROM recent_runs
HAVING count(*) > 0
