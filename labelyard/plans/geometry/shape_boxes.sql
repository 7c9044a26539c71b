-- uses: outline_boxes
SELECT
    id AS shape_id,
    CASE
        WHEN coalesce(points, '') = '' THEN 'missing'
        WHEN NOT list_bool_and([
            regexp_full_match(trim(e, ' '), '-?[0-9]{1,9}(\.[0-9]+)?(e-[0-9]{1,2})?')
            FOR e IN string_split(points, ',')
        ]) THEN 'not_numeric'
        WHEN area IS NULL THEN 'bad_count'
        ELSE 'ok'
    END AS status,
    n_vertices, x_min, y_min, x_max, y_max, area
FROM engine_labeledshape LEFT JOIN outline_boxes USING (points)
