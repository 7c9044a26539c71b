-- uses: distinct_changes
WITH job_days AS (
    SELECT
        job_id,
        unnest(generate_series(min(day), (SELECT max(day) FROM distinct_changes), INTERVAL 1 DAY))::DATE
            AS day
    FROM distinct_changes
    GROUP BY job_id
),
closing AS (
    SELECT *
    FROM distinct_changes
    QUALIFY row_number() OVER (PARTITION BY job_id, day ORDER BY updated_date DESC, change_id DESC) = 1
)
SELECT d.day, c.stage, count(*) AS n_jobs
FROM job_days d ASOF JOIN closing c ON c.job_id = d.job_id AND c.day <= d.day
WHERE c.op <> 'delete' AND c.stage IS NOT NULL
GROUP BY d.day, c.stage
