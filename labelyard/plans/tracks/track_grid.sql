-- Every track on every live frame of its job, with the latest frame that has a counting keyframe.
-- uses: live_frames
SELECT
    t.job_id, t.id AS track_id, f.frame,
    max(k.frame) OVER so_far AS key_frame,
    last_value(k.visible IGNORE NULLS) OVER so_far AS visible
FROM engine_labeledtrack t
JOIN live_frames f ON f.job_id = t.job_id
LEFT JOIN (
    SELECT track_id, frame, bool_or(NOT outside) AS visible
    FROM engine_trackedshape
    WHERE outside IS NOT NULL
    GROUP BY track_id, frame
) k ON k.track_id = t.id AND k.frame = f.frame
WINDOW so_far AS (PARTITION BY t.id ORDER BY f.frame)
