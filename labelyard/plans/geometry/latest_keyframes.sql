-- The last-saved keyframe with a known flag on each frame of a track, with its box if readable.
-- uses: outline_boxes
SELECT track_id, frame, outside, x_min, y_min, x_max, y_max, area
FROM engine_trackedshape LEFT JOIN outline_boxes USING (points)
WHERE outside IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY track_id, frame)
