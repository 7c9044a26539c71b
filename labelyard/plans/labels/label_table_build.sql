-- uses: job_context, live_frames, track_fill_intended
WITH items AS (
    SELECT job_id, 'shape' AS kind, id AS source_id, label_id, frame, points
    FROM engine_labeledshape SEMI JOIN live_frames USING (job_id, frame)
    UNION ALL
    SELECT f.job_id, 'track', f.track_id, t.label_id, f.frame, f.points
    FROM track_fill_intended f JOIN engine_labeledtrack t ON t.id = f.track_id
)
SELECT
    j.project_id, j.job_id, x.kind, x.source_id, i.id AS image_id, x.frame,
    i.path AS file_name, l.name AS class, x.points
FROM items x
JOIN job_context j ON j.job_id = x.job_id
JOIN engine_image i ON i.data_id = j.data_id AND i.frame = x.frame
JOIN engine_label l ON l.id = x.label_id
