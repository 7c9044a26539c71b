-- uses: resolved_shapes, project_jobs
SELECT job_id, path, name, points
FROM resolved_shapes JOIN project_jobs USING (job_id)
