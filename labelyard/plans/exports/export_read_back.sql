-- uses: shape_labels
SELECT
    unnest(['validated', 'all']) AS layout,
    nullif(path, '') AS file_name,
    nullif(name, '') AS class,
    nullif(points, '') AS points
FROM shape_labels
