-- uses: image_positions
SELECT i.id AS image_id, i.data_id, i.frame, i.pos, i.path, o.id AS lookup_id, o.path AS lookup_path
FROM image_positions i
LEFT JOIN image_positions o ON o.data_id = i.data_id AND o.pos = i.frame
WHERE i.pos <> i.frame
