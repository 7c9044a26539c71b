-- All labels of sound jobs as the legacy exports give them.
-- uses: resolved_shapes, legacy_track_rows, job_integrity
SELECT job_id, 'shape' AS kind, frame, path AS file_name, name AS class, points
FROM resolved_shapes
WHERE job_id NOT IN (SELECT job_id FROM job_integrity)
UNION ALL
SELECT job_id, 'track', frame, path, name, points FROM legacy_track_rows
