WITH RECURSIVE links AS (
    SELECT DISTINCT a.data_id AS one, b.data_id AS other
    FROM engine_image a JOIN engine_image b USING (path)
    WHERE path <> '' AND a.data_id <> b.data_id
),
reached (data_id, member) AS (
    SELECT data_id, data_id FROM engine_image WHERE data_id IS NOT NULL
    UNION
    SELECT r.data_id, l.other FROM reached r JOIN links l ON l.one = r.member
)
SELECT data_id, min(member) AS family_id, count(*) AS n_uploads FROM reached GROUP BY data_id
