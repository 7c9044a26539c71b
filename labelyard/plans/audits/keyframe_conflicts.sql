SELECT
    track_id, frame, count(*) AS n_rows,
    count(DISTINCT {outside: outside, points: points}) AS n_variants,
    max(id) AS latest_id,
    CASE
        WHEN count(DISTINCT outside) = 2 THEN 'visibility'
        WHEN n_variants = 1 THEN 'repeat'
        ELSE 'content'
    END AS conflict
FROM engine_trackedshape
GROUP BY track_id, frame
HAVING count(*) > 1
