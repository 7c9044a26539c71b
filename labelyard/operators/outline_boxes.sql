-- Every distinct points text of a shape or keyframe that can be read, with its box.
WITH texts AS (
    SELECT points, [trim(e, ' ') FOR e IN string_split(points, ',')] AS elements
    FROM (SELECT points FROM engine_labeledshape UNION SELECT points FROM engine_trackedshape)
),
axes AS (
    SELECT
        points,
        [TRY_CAST(elements[i] AS DOUBLE) FOR i IN generate_series(1, len(elements), 2)] AS xs,
        [TRY_CAST(elements[i] AS DOUBLE) FOR i IN generate_series(2, len(elements), 2)] AS ys
    FROM texts
    WHERE len(elements) >= 4
        AND len(elements) % 2 = 0
        AND list_bool_and(
            [regexp_full_match(e, '-?[0-9]{1,9}(\.[0-9]+)?(e-[0-9]{1,2})?') FOR e IN elements]
        )
)
SELECT
    points,
    len(xs)::INTEGER AS n_vertices,
    list_min(xs) AS x_min, list_min(ys) AS y_min, list_max(xs) AS x_max, list_max(ys) AS y_max,
    (x_max - x_min) * (y_max - y_min) AS area
FROM axes
