SELECT job_id, segment_id, stage, updated_date
FROM (
    SELECT job_id, segment_id, stage, updated_date, change_id, op FROM job_changes
    UNION ALL
    SELECT id, segment_id, stage, updated_date, NULL, 'stored' FROM engine_job
)
QUALIFY op <> 'delete' AND row_number() OVER (
    PARTITION BY job_id ORDER BY updated_date DESC NULLS LAST, change_id DESC NULLS LAST
) = 1
