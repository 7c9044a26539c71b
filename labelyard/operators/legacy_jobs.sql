-- Each job with the frame range and image list of the segment that has the job's id.
-- uses: job_context
SELECT
    j.job_id,
    s.start_frame::BIGINT AS first_frame,
    s.stop_frame::BIGINT - s.start_frame AS last_frame,
    t.data_id AS list_id,
    string_split(j.deleted_frames, ',') AS deleted,
    CASE
        WHEN NOT j.has_upload THEN 'no_data'
        WHEN j.deleted_frames IS NULL THEN 'null_deleted_frames'
        WHEN s.id IS NULL THEN 'no_bounds'
    END AS reason
FROM job_context j
LEFT JOIN (SELECT * FROM engine_segment WHERE id IN (SELECT segment_id FROM engine_job)) s
    ON s.id = j.job_id
LEFT JOIN engine_task t ON t.id = s.task_id
