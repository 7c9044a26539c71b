-- The tracks of sound jobs as the legacy rules fill them, with the origin of each row.
-- uses: resolved_keyframes, active_frames, legacy_repetitions, image_positions, job_integrity
WITH drawn AS (
    SELECT job_id, path, name, track_id, points, outside, frame
    FROM resolved_keyframes SEMI JOIN active_frames USING (job_id, frame)
    WHERE NOT outside
)
SELECT *
FROM (
    SELECT job_id, path, name, track_id, points, outside, frame, 'stray' AS origin
    FROM resolved_keyframes ANTI JOIN active_frames USING (job_id, frame)
    UNION ALL
    SELECT *, 'drawn' FROM drawn WHERE frame = 0
    UNION ALL
    SELECT DISTINCT *, 'drawn' FROM drawn WHERE frame <> 0
    UNION ALL
    SELECT
        r.job_id, i.path, r.name, r.track_id, r.points, r.outside, r.frame::INTEGER,
        CASE WHEN r.seeded THEN 'seeded' ELSE 'carried' END
    FROM legacy_repetitions r
    JOIN image_positions i ON i.data_id = r.list_id AND i.pos = r.frame
)
WHERE job_id NOT IN (SELECT job_id FROM job_integrity)
