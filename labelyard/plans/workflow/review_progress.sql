-- uses: job_context
WITH jobs AS (SELECT *, greatest(stop_frame::BIGINT - start_frame + 1, 0) AS frames FROM job_context)
SELECT
    p.id AS project_id, p.name,
    count(*) FILTER (stage = 'annotation') AS n_annotation,
    count(*) FILTER (stage = 'validation') AS n_validation,
    count(*) FILTER (stage = 'acceptance') AS n_acceptance,
    count(job_id) - n_annotation - n_validation - n_acceptance AS n_other,
    coalesce(sum(frames), 0)::BIGINT AS n_frames,
    coalesce(sum(frames) FILTER (stage = 'acceptance'), 0) / nullif(n_frames, 0) AS accepted_share
FROM engine_project p
LEFT JOIN jobs j ON j.project_id = p.id
GROUP BY p.id, p.name
