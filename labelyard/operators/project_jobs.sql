-- The jobs of the projects that are exported by default.
-- uses: job_context
SELECT *
FROM job_context
WHERE project_id IN (SELECT id FROM engine_project WHERE id IN (32, 34))
