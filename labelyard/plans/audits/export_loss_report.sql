-- uses: job_context
WITH items AS (
    SELECT 'shape' AS kind, job_id, label_id, frame FROM engine_labeledshape
    UNION ALL
    SELECT 'track', t.job_id, t.label_id, k.frame
    FROM engine_trackedshape k LEFT JOIN engine_labeledtrack t ON t.id = k.track_id
),
judged AS (
    SELECT
        x.kind, j.project_id, i.n_images,
        CASE
            WHEN x.job_id IS NULL THEN 'no_track'
            WHEN j.job_id IS NULL THEN 'no_job'
            WHEN NOT j.has_segment THEN 'no_segment'
            WHEN NOT j.has_task THEN 'no_task'
            WHEN l.id IS NULL THEN 'no_label'
            WHEN i.n_images IS NULL THEN 'no_image'
            ELSE 'resolved'
        END AS outcome
    FROM items x
    LEFT JOIN job_context j ON j.job_id = x.job_id
    LEFT JOIN engine_label l ON l.id = x.label_id
    LEFT JOIN (SELECT data_id, frame, count(*) AS n_images FROM engine_image GROUP BY ALL) i
        ON i.data_id = j.data_id AND i.frame = x.frame
)
SELECT
    kind, project_id, outcome, count(*) AS n_source,
    CASE WHEN outcome = 'resolved' THEN sum(n_images) ELSE 0 END::BIGINT AS n_rows
FROM judged
GROUP BY kind, project_id, outcome
