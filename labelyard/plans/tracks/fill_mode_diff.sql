-- uses: track_fill, label_table_build
WITH existing AS (SELECT job_id, track_id, frame, path, points FROM track_fill),
corrected AS (
    SELECT job_id, source_id, frame, file_name, points FROM label_table_build WHERE kind = 'track'
)
SELECT
    job_id,
    count(*) FILTER (side = 'both') AS n_both,
    count(*) FILTER (side = 'existing') AS n_only_existing,
    count(*) FILTER (side = 'corrected') AS n_only_corrected
FROM (
    SELECT job_id, 'both' AS side FROM (FROM existing INTERSECT ALL FROM corrected)
    UNION ALL
    SELECT job_id, 'existing' FROM (FROM existing EXCEPT ALL FROM corrected)
    UNION ALL
    SELECT job_id, 'corrected' FROM (FROM corrected EXCEPT ALL FROM existing)
)
GROUP BY job_id
