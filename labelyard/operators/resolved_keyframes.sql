-- Keyframes with their track's job and class, once per image of their frame.
-- uses: job_context
SELECT
    k.id AS keyframe_id, t.job_id, k.track_id, k.frame, k.outside, k.points,
    l.name, i.id AS image_id, i.path
FROM engine_trackedshape k
JOIN engine_labeledtrack t ON t.id = k.track_id
JOIN job_context j ON j.job_id = t.job_id
JOIN engine_label l ON l.id = t.label_id
JOIN engine_image i ON i.data_id = j.data_id AND i.frame = k.frame
