-- uses: distinct_changes
WITH paused AS (
    SELECT
        *,
        epoch_us(updated_date) - lag(epoch_us(updated_date))
            OVER (PARTITION BY job_id ORDER BY updated_date, change_id) AS pause
    FROM distinct_changes
)
SELECT job_id, min(updated_date) AS started_at, max(updated_date) AS ended_at, count(*) AS n_changes
FROM (
    SELECT
        *,
        count(*) FILTER (pause > 1800000000)
            OVER (PARTITION BY job_id ORDER BY updated_date, change_id) AS long_pauses
    FROM paused
)
GROUP BY job_id, long_pauses
