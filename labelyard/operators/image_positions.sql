-- Each image's zero-based place in its upload.
SELECT *, row_number() OVER (PARTITION BY data_id ORDER BY frame, id) - 1 AS pos
FROM engine_image
WHERE data_id IS NOT NULL
