-- uses: label_table_build
SELECT
    level,
    CASE WHEN level <> 'total' THEN project_id END AS project_id,
    CASE WHEN level = 'class' THEN class END AS class,
    count(*) FILTER (kind = 'shape') AS n_shape_labels,
    count(*) FILTER (kind = 'track') AS n_track_labels,
    count(DISTINCT source_id) FILTER (kind = 'track') AS n_tracks,
    count(DISTINCT image_id) AS n_images
FROM (SELECT *, unnest(['class', 'project', 'total']) AS level FROM label_table_build)
GROUP BY 1, 2, 3
