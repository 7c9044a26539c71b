-- uses: job_context, outline_boxes
WITH pairs AS (
    SELECT
        a.job_id AS job_a, b.job_id AS job_b,
        greatest(a.start_frame, b.start_frame) AS first_frame,
        least(a.stop_frame, b.stop_frame) AS last_frame
    FROM job_context a JOIN job_context b ON a.task_id = b.task_id AND a.job_id < b.job_id
    WHERE first_frame <= last_frame
),
shapes AS (SELECT * FROM engine_labeledshape JOIN outline_boxes USING (points)),
drawn AS (
    SELECT p.job_a, p.job_b, s.*
    FROM (SELECT *, unnest([job_a, job_b]) AS job_id FROM pairs) p
    JOIN shapes s ON s.job_id = p.job_id AND s.frame BETWEEN p.first_frame AND p.last_frame
),
compared AS (
    SELECT
        job_a, job_b, a.id, a.area + b.area AS both_areas,
        greatest(least(a.x_max, b.x_max) - greatest(a.x_min, b.x_min), 0)
            * greatest(least(a.y_max, b.y_max) - greatest(a.y_min, b.y_min), 0) AS shared
    FROM drawn a JOIN drawn b USING (job_a, job_b, frame, label_id)
    WHERE a.job_id <> b.job_id
),
matched AS (
    SELECT DISTINCT job_a, job_b, id, true AS is_matched
    FROM compared
    WHERE shared / nullif(both_areas - shared, 0) >= 0.5
)
SELECT
    job_a, job_b, last_frame::BIGINT - first_frame + 1 AS n_frames,
    count(*) FILTER (job_id = job_a) AS n_a,
    count(*) FILTER (job_id = job_b) AS n_b,
    count(*) FILTER (job_id = job_a AND is_matched) AS n_matched_a,
    count(*) FILTER (job_id = job_b AND is_matched) AS n_matched_b
FROM pairs LEFT JOIN drawn USING (job_a, job_b) LEFT JOIN matched USING (job_a, job_b, id)
GROUP BY job_a, job_b, first_frame, last_frame
