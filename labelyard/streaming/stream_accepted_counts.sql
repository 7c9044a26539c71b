WITH accepted AS (
    SELECT job_id
    FROM job_changes
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY updated_date DESC, change_id DESC) = 1
        AND stage = 'acceptance' AND op <> 'delete'
)
SELECT l.name AS class, count(*) AS n_shapes, count(DISTINCT job_id) AS n_jobs
FROM engine_labeledshape s
JOIN accepted USING (job_id)
JOIN engine_label l ON l.id = s.label_id
GROUP BY l.name
