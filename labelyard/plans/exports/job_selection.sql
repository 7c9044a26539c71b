-- uses: job_context, project_jobs
WITH jobs AS (
    SELECT *, stage = 'acceptance' AS accepted, make_timestamp(epoch_us(updated_date))::DATE AS day
    FROM job_context
)
SELECT
    job_id, task_id, project_id,
    job_id IN (SELECT job_id FROM project_jobs) AS in_all,
    job_id IN (SELECT job_id FROM project_jobs WHERE stage = 'acceptance') AS in_validated,
    (accepted AND day <= DATE '2024-05-28') IS TRUE AS in_listing,
    (accepted AND day = DATE '2024-05-27') IS TRUE AS in_prior_day
FROM jobs
