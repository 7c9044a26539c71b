-- uses: track_grid, job_context
SELECT
    job_id, track_id, key_frame AS first_frame,
    coalesce(lead(key_frame) OVER (PARTITION BY track_id ORDER BY key_frame) - 1, stop_frame)
        AS last_frame,
    visible, count(*) AS n_frames
FROM track_grid JOIN job_context USING (job_id)
WHERE key_frame IS NOT NULL
GROUP BY job_id, track_id, key_frame, visible, stop_frame
