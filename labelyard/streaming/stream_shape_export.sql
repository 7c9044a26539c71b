-- uses: resolved_shapes, project_jobs
SELECT shape_id, image_id, job_id, path AS file_name, name AS class, points
FROM resolved_shapes JOIN project_jobs USING (job_id)
