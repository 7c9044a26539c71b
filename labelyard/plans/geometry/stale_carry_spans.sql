-- uses: latest_keyframes
WITH pairs AS (
    SELECT
        a.track_id, a.frame AS from_frame, b.frame AS to_frame, a.area + b.area AS both_areas,
        greatest(least(a.x_max, b.x_max) - greatest(a.x_min, b.x_min), 0)
            * greatest(least(a.y_max, b.y_max) - greatest(a.y_min, b.y_min), 0) AS shared
    FROM latest_keyframes a
    ASOF JOIN latest_keyframes b ON b.track_id = a.track_id AND a.frame < b.frame
    WHERE NOT a.outside AND NOT b.outside AND b.frame::BIGINT - a.frame > 1
)
SELECT track_id, from_frame, to_frame, coalesce(shared / nullif(both_areas - shared, 0), 0) AS overlap
FROM pairs
WHERE both_areas IS NOT NULL AND overlap < 0.5
