-- uses: resolved_keyframes
SELECT
    job_id,
    row_number() OVER (PARTITION BY job_id ORDER BY frame, keyframe_id, image_id) AS seq,
    path, name, track_id, points, outside, frame
FROM resolved_keyframes
