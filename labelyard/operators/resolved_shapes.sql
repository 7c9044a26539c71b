-- Static shapes with their class, once per image of their frame.
-- uses: job_context
SELECT s.id AS shape_id, s.job_id, s.frame, s.points, l.name, i.id AS image_id, i.path
FROM engine_labeledshape s
JOIN job_context j ON j.job_id = s.job_id
JOIN engine_label l ON l.id = s.label_id
JOIN engine_image i ON i.data_id = j.data_id AND i.frame = s.frame
