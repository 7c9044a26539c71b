-- uses: legacy_labels, project_jobs
SELECT job_id, kind, frame, file_name, class, points, stage
FROM legacy_labels JOIN project_jobs USING (job_id)
