-- uses: track_grid
WITH seen AS (
    SELECT *, lag(visible) OVER (PARTITION BY track_id ORDER BY frame) AS was_visible
    FROM track_grid
    QUALIFY visible
)
SELECT
    t.id AS track_id, t.job_id, t.label_id,
    min(frame) AS first_frame, max(frame) AS last_frame, count(frame) AS n_visible,
    count(frame) FILTER (frame = key_frame) AS n_drawn,
    count(frame) FILTER (was_visible IS NOT TRUE) AS n_appearances
FROM engine_labeledtrack t
LEFT JOIN seen ON seen.track_id = t.id
GROUP BY t.id, t.job_id, t.label_id
