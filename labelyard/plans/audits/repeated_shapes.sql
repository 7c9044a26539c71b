SELECT min(id) AS first_id, job_id, label_id, frame, points, max(id) AS last_id, count(*) AS n_copies
FROM engine_labeledshape
GROUP BY job_id, label_id, frame, points
HAVING count(*) > 1
