-- Every job with its segment, task and upload, and the trimmed list of its deleted frames.
SELECT
    j.id AS job_id, j.stage, j.updated_date,
    s.task_id, s.start_frame, s.stop_frame,
    t.project_id, t.data_id, d.deleted_frames,
    s.id IS NOT NULL AS has_segment,
    t.id IS NOT NULL AS has_task,
    d.id IS NOT NULL AS has_upload,
    [trim(e, ' ') FOR e IN string_split(coalesce(d.deleted_frames, ''), ',')] AS deleted
FROM engine_job j
LEFT JOIN engine_segment s ON s.id = j.segment_id
LEFT JOIN engine_task t ON t.id = s.task_id
LEFT JOIN engine_data d ON d.id = t.data_id
