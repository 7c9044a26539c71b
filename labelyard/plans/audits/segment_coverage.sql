-- The count can only change where a segment starts or has just ended, so it is taken there.
WITH segments AS (SELECT * FROM engine_segment WHERE start_frame <= stop_frame),
frames AS (SELECT DISTINCT task_id, unnest([start_frame, stop_frame::BIGINT + 1]) AS frame FROM segments),
changes AS (
    SELECT f.task_id, f.frame, count(s.id) AS n_segments
    FROM frames f
    LEFT JOIN segments s ON s.task_id = f.task_id AND f.frame BETWEEN s.start_frame AND s.stop_frame
    GROUP BY f.task_id, f.frame
    QUALIFY n_segments IS DISTINCT FROM lag(n_segments) OVER (PARTITION BY f.task_id ORDER BY f.frame)
),
runs AS (SELECT *, lead(frame) OVER (PARTITION BY task_id ORDER BY frame) AS next_frame FROM changes)
SELECT task_id, frame::INTEGER AS first_frame, (next_frame - 1)::INTEGER AS last_frame, n_segments
FROM runs
WHERE next_frame IS NOT NULL
