-- uses: keyframe_intervals
SELECT
    track_id, job_id, first_frame AS last_key_frame, n_frames - 1 AS n_carried,
    EXISTS (
        SELECT 1 FROM engine_trackedshape k
        WHERE k.track_id = i.track_id AND k.outside AND k.frame > i.first_frame
    ) AS close_ignored
FROM (
    SELECT * FROM keyframe_intervals QUALIFY first_frame = max(first_frame) OVER (PARTITION BY track_id)
) i
WHERE visible AND n_frames > 1
