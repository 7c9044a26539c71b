-- uses: track_grid, latest_keyframes
WITH grid AS (
    SELECT
        *,
        min(frame) FILTER (frame = key_frame) OVER (
            PARTITION BY track_id ORDER BY frame ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
        ) AS next_frame,
        (frame::DOUBLE - key_frame) / (next_frame::DOUBLE - key_frame) AS part
    FROM track_grid
)
SELECT
    g.track_id, g.frame,
    coalesce(a.x_min + (b.x_min - a.x_min) * part, a.x_min) AS x_min,
    coalesce(a.y_min + (b.y_min - a.y_min) * part, a.y_min) AS y_min,
    coalesce(a.x_max + (b.x_max - a.x_max) * part, a.x_max) AS x_max,
    coalesce(a.y_max + (b.y_max - a.y_max) * part, a.y_max) AS y_max
FROM grid g
JOIN latest_keyframes a ON a.track_id = g.track_id AND a.frame = g.key_frame
LEFT JOIN latest_keyframes b ON b.track_id = g.track_id AND b.frame = g.next_frame
WHERE NOT a.outside AND a.area IS NOT NULL
