SELECT path, count(DISTINCT data_id) AS n_uploads, count(*) AS n_images, min(data_id) AS first_data_id
FROM engine_image
WHERE data_id IS NOT NULL AND path <> ''
GROUP BY path
HAVING n_uploads > 1
