-- uses: job_context
SELECT
    kind, row_id, job_id, frame,
    CASE
        WHEN frame < start_frame OR frame > stop_frame THEN 'out_of_range'
        WHEN list_contains(deleted, frame::VARCHAR) THEN 'deleted'
    END AS reason
FROM (
    SELECT 'shape' AS kind, id AS row_id, job_id, frame FROM engine_labeledshape
    UNION ALL
    SELECT 'track', k.id, t.job_id, k.frame
    FROM engine_trackedshape k JOIN engine_labeledtrack t ON t.id = k.track_id
)
JOIN job_context USING (job_id)
WHERE has_segment AND reason IS NOT NULL
