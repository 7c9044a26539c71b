-- uses: legacy_labels, project_jobs
SELECT file_name, class, points, DATE '2024-05-28' AS run_date
FROM legacy_labels JOIN project_jobs USING (job_id)
WHERE stage = 'acceptance'
