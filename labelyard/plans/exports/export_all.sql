-- uses: legacy_labels, project_jobs
SELECT file_name, class, points
FROM legacy_labels JOIN project_jobs USING (job_id)
