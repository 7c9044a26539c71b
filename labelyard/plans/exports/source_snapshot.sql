SELECT
    'engine_project' AS table_name, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id,
    count(*) - count(name) AS n_nulls
FROM engine_project
UNION ALL
SELECT 'engine_task', count(*), min(id), max(id), 2 * count(*) - count(project_id) - count(data_id)
FROM engine_task
UNION ALL
SELECT 'engine_data', count(*), min(id), max(id), count(*) - count(deleted_frames)
FROM engine_data
UNION ALL
SELECT 'engine_segment', count(*), min(id), max(id),
    3 * count(*) - count(task_id) - count(start_frame) - count(stop_frame)
FROM engine_segment
UNION ALL
SELECT 'engine_job', count(*), min(id), max(id),
    3 * count(*) - count(segment_id) - count(stage) - count(updated_date)
FROM engine_job
UNION ALL
SELECT 'engine_image', count(*), min(id), max(id),
    3 * count(*) - count(data_id) - count(frame) - count(path)
FROM engine_image
UNION ALL
SELECT 'engine_label', count(*), min(id), max(id), count(*) - count(name)
FROM engine_label
UNION ALL
SELECT 'engine_labeledshape', count(*), min(id), max(id),
    4 * count(*) - count(job_id) - count(label_id) - count(frame) - count(points)
FROM engine_labeledshape
UNION ALL
SELECT 'engine_labeledtrack', count(*), min(id), max(id),
    2 * count(*) - count(job_id) - count(label_id)
FROM engine_labeledtrack
UNION ALL
SELECT 'engine_trackedshape', count(*), min(id), max(id),
    4 * count(*) - count(track_id) - count(frame) - count(outside) - count(points)
FROM engine_trackedshape
