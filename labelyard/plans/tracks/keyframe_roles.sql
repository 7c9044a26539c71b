-- uses: resolved_keyframes, legacy_jobs, active_frames, job_integrity
WITH keyframes AS (
    SELECT
        t.job_id, k.track_id, k.id AS keyframe_id, k.frame,
        CASE
            WHEN t.id IS NULL THEN 'no_track'
            WHEN j.job_id IS NULL THEN 'no_job'
            WHEN t.job_id IN (SELECT job_id FROM job_integrity) THEN 'quarantined'
            WHEN t.label_id NOT IN (SELECT id FROM engine_label) THEN 'no_label'
            WHEN k.id NOT IN (SELECT keyframe_id FROM resolved_keyframes) THEN 'no_image'
            WHEN a.frame IS NULL THEN 'stray'
            WHEN k.outside THEN 'closing'
            WHEN NOT k.outside THEN 'drawn'
            ELSE 'ignored'
        END AS role,
        CASE
            WHEN list_contains(j.deleted, j.first_frame::VARCHAR) THEN 0 ELSE j.first_frame - 1
        END AS seed_frame
    FROM engine_trackedshape k
    LEFT JOIN engine_labeledtrack t ON t.id = k.track_id
    LEFT JOIN legacy_jobs j ON j.job_id = t.job_id
    LEFT JOIN active_frames a ON a.job_id = t.job_id AND a.frame = k.frame
),
used AS (
    SELECT k.keyframe_id, k.frame = k.seed_frame AS is_seed, later.frame AS next_frame
    FROM (SELECT * FROM keyframes WHERE role IN ('stray', 'closing', 'drawn', 'ignored')) k
    ASOF LEFT JOIN (SELECT * FROM keyframes WHERE role IN ('drawn', 'closing')) later
        ON later.track_id = k.track_id AND later.frame > k.frame
)
SELECT job_id, track_id, keyframe_id, frame, role, is_seed IS TRUE AS is_seed, next_frame
FROM keyframes LEFT JOIN used USING (keyframe_id)
