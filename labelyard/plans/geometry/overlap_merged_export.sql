-- The labels of each shared image and class are taken in turn, best job first.
-- uses: label_table_build, job_context, live_frames, outline_boxes
WITH RECURSIVE shared_frames AS (
    SELECT task_id, frame FROM live_frames JOIN job_context USING (job_id)
    GROUP BY ALL HAVING count(*) > 1
),
ranked AS MATERIALIZED (
    SELECT
        l.*, j.task_id, b.* EXCLUDE (points), s.frame IS NOT NULL AS is_shared,
        dense_rank() OVER (ORDER BY j.task_id, l.image_id, l.class) AS place,
        row_number() OVER (
            PARTITION BY j.task_id, l.image_id, l.class
            ORDER BY list_position(['acceptance', 'validation', 'annotation'], j.stage) NULLS LAST,
                l.job_id, l.kind, l.source_id
        ) AS turn
    FROM label_table_build l
    JOIN job_context j ON j.job_id = l.job_id
    LEFT JOIN shared_frames s ON s.task_id = j.task_id AND s.frame = l.frame
    LEFT JOIN outline_boxes b ON b.points = l.points
),
compared AS (
    SELECT
        place, a.turn, b.turn AS earlier, a.job_id <> b.job_id AS of_two_jobs,
        a.points IS NOT DISTINCT FROM b.points AS same_text, a.area + b.area AS both_areas,
        greatest(least(a.x_max, b.x_max) - greatest(a.x_min, b.x_min), 0)
            * greatest(least(a.y_max, b.y_max) - greatest(a.y_min, b.y_min), 0) AS shared
    FROM ranked a JOIN ranked b USING (place)
    WHERE a.is_shared AND b.turn < a.turn
),
threats AS MATERIALIZED (
    SELECT place, turn, list(earlier) AS rivals,
        row_number() OVER (PARTITION BY place ORDER BY turn) AS step
    FROM compared
    WHERE same_text OR (of_two_jobs AND shared / nullif(both_areas - shared, 0) >= 0.5)
    GROUP BY place, turn
),
walk (place, step, dropped) AS (
    SELECT DISTINCT place, 0::BIGINT, []::BIGINT[] FROM threats
    UNION ALL
    SELECT t.place, t.step,
        CASE WHEN list_has_all(dropped, rivals) THEN dropped ELSE list_append(dropped, turn) END
    FROM walk w JOIN threats t ON t.place = w.place AND t.step = w.step + 1
)
SELECT project_id, job_id, kind, source_id, image_id, frame, file_name, class, points, task_id
FROM ranked ANTI JOIN (SELECT place, unnest(dropped) AS turn FROM walk) USING (place, turn)
