-- uses: job_stage_history, job_context
WITH moves AS (
    SELECT
        a.job_id, a.state AS from_state, b.state AS to_state,
        (epoch_us(a.valid_to) - epoch_us(a.valid_from)) / 3600000000 AS hours
    FROM job_stage_history a
    JOIN job_stage_history b ON b.job_id = a.job_id AND b.version = a.version + 1
)
SELECT
    project_id, from_state, to_state, count(*) AS n_transitions, count(DISTINCT job_id) AS n_jobs,
    avg(hours) AS mean_hours, median(hours) AS median_hours
FROM moves LEFT JOIN job_context USING (job_id)
GROUP BY project_id, from_state, to_state
