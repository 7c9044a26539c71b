-- uses: legacy_labels, project_jobs, job_integrity
WITH selected AS (
    SELECT 'validated' AS export_name, job_id FROM project_jobs WHERE stage = 'acceptance'
    UNION ALL
    SELECT 'all', job_id FROM project_jobs
)
SELECT
    export_name,
    count(DISTINCT s.job_id) AS n_jobs,
    count(DISTINCT f.job_id) AS n_quarantined,
    count(*) FILTER (l.kind = 'shape') AS n_shape_rows,
    count(*) FILTER (l.kind = 'track') AS n_track_rows
FROM (VALUES ('validated'), ('all')) exports (export_name)
LEFT JOIN selected s USING (export_name)
LEFT JOIN job_integrity f ON f.job_id = s.job_id
LEFT JOIN legacy_labels l ON l.job_id = s.job_id
GROUP BY export_name
