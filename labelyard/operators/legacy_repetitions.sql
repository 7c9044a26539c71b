-- The rows that the legacy fill repeats, found by looking back from every track and active frame.
-- uses: legacy_jobs, active_frames, resolved_keyframes
WITH grid AS (
    SELECT
        a.job_id, t.track_id, a.frame,
        -- An active frame 0 starts afresh, whether or not the track has a keyframe there.
        max(CASE WHEN k.frame IS NOT NULL OR a.frame = 0 THEN a.frame END)
            OVER (PARTITION BY t.track_id ORDER BY a.frame) AS decided_at
    FROM active_frames a
    JOIN (SELECT DISTINCT job_id, track_id FROM resolved_keyframes) t ON t.job_id = a.job_id
    LEFT JOIN (SELECT DISTINCT track_id, frame FROM resolved_keyframes WHERE outside IS NOT NULL) k
        ON k.track_id = t.track_id AND k.frame = a.frame
),
lookups AS (
    SELECT
        g.*, j.list_id,
        coalesce(
            g.decided_at,
            CASE WHEN list_contains(j.deleted, j.first_frame::VARCHAR) THEN 0 ELSE j.first_frame - 1 END
        ) AS source_frame
    FROM grid g
    JOIN legacy_jobs j ON j.job_id = g.job_id
    WHERE g.decided_at IS DISTINCT FROM g.frame
)
SELECT DISTINCT
    g.job_id, g.list_id, g.track_id, g.frame, k.name, k.points, k.outside,
    g.decided_at IS NULL AS seeded
FROM lookups g
JOIN resolved_keyframes k ON k.track_id = g.track_id AND k.frame = g.source_frame
WHERE g.decided_at IS NULL OR NOT k.outside
