-- uses: resolved_shapes, resolved_keyframes, job_selection
SELECT 'shape' AS kind, path, name, points
FROM resolved_shapes JOIN job_selection USING (job_id)
WHERE in_listing
UNION ALL
SELECT 'track', path, name, points
FROM resolved_keyframes JOIN job_selection USING (job_id)
WHERE in_listing
