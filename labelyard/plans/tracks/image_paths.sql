-- uses: job_context, legacy_jobs, active_frames, image_positions, job_integrity
SELECT
    job_id, i.pos, i.id AS image_id, i.path,
    (i.data_id = j.data_id AND i.frame = i.pos) IS TRUE AS is_own_image
FROM job_context j
JOIN legacy_jobs l USING (job_id)
JOIN active_frames a USING (job_id)
JOIN image_positions i ON i.data_id = l.list_id AND i.pos = a.frame
WHERE a.frame <> 0 AND job_id NOT IN (SELECT job_id FROM job_integrity)
