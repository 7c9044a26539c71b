-- uses: label_table_build
SELECT
    project_id,
    (row_number() OVER (PARTITION BY project_id ORDER BY count(*) DESC, image_id))::INTEGER AS place,
    image_id, file_name, count(*) AS n_labels, count(*) FILTER (kind = 'track') AS n_track_labels
FROM label_table_build
GROUP BY project_id, image_id, file_name
QUALIFY place <= 20
