SELECT 'engine_task' AS table_name, 'project_id' AS column_name, id AS row_id, project_id AS missing_id
FROM engine_task WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT id FROM engine_project)
UNION ALL
SELECT 'engine_task', 'data_id', id, data_id
FROM engine_task WHERE data_id IS NOT NULL AND data_id NOT IN (SELECT id FROM engine_data)
UNION ALL
SELECT 'engine_image', 'data_id', id, data_id
FROM engine_image WHERE data_id IS NOT NULL AND data_id NOT IN (SELECT id FROM engine_data)
UNION ALL
SELECT 'engine_segment', 'task_id', id, task_id
FROM engine_segment WHERE task_id NOT IN (SELECT id FROM engine_task)
UNION ALL
SELECT 'engine_job', 'segment_id', id, segment_id
FROM engine_job WHERE segment_id NOT IN (SELECT id FROM engine_segment)
UNION ALL
SELECT 'engine_labeledshape', 'job_id', id, job_id
FROM engine_labeledshape WHERE job_id NOT IN (SELECT id FROM engine_job)
UNION ALL
SELECT 'engine_labeledshape', 'label_id', id, label_id
FROM engine_labeledshape WHERE label_id NOT IN (SELECT id FROM engine_label)
UNION ALL
SELECT 'engine_labeledtrack', 'job_id', id, job_id
FROM engine_labeledtrack WHERE job_id NOT IN (SELECT id FROM engine_job)
UNION ALL
SELECT 'engine_labeledtrack', 'label_id', id, label_id
FROM engine_labeledtrack WHERE label_id NOT IN (SELECT id FROM engine_label)
UNION ALL
SELECT 'engine_trackedshape', 'track_id', id, track_id
FROM engine_trackedshape WHERE track_id NOT IN (SELECT id FROM engine_labeledtrack)
