-- uses: job_context, outline_boxes
WITH RECURSIVE tracks AS (
    SELECT t.id AS track_id, job_id, task_id, label_id
    FROM engine_labeledtrack t JOIN job_context USING (job_id)
    WHERE has_segment
),
seen AS (
    SELECT *
    FROM engine_trackedshape JOIN tracks USING (track_id) JOIN outline_boxes USING (points)
    WHERE NOT outside
),
compared AS (
    SELECT
        a.track_id AS one, b.track_id AS other, a.area + b.area AS both_areas,
        greatest(least(a.x_max, b.x_max) - greatest(a.x_min, b.x_min), 0)
            * greatest(least(a.y_max, b.y_max) - greatest(a.y_min, b.y_min), 0) AS shared
    FROM seen a JOIN seen b USING (task_id, label_id, frame)
    WHERE a.job_id <> b.job_id
),
links AS MATERIALIZED (
    SELECT DISTINCT one, other FROM compared WHERE shared / nullif(both_areas - shared, 0) >= 0.5
),
reached (track_id, member) AS (
    SELECT track_id, track_id FROM tracks
    UNION
    SELECT r.track_id, l.other FROM reached r JOIN links l ON l.one = r.member
)
SELECT track_id, min(member) AS object_id, count(*) AS n_tracks FROM reached GROUP BY track_id
