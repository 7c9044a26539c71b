-- uses: label_table_build, project_jobs
SELECT file_name, class, points, DATE '2024-05-28' AS run_date
FROM label_table_build JOIN project_jobs USING (job_id)
WHERE stage = 'acceptance'
