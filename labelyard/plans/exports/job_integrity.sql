-- uses: legacy_jobs, legacy_repetitions, image_positions
SELECT job_id, reason FROM legacy_jobs WHERE reason IS NOT NULL
UNION ALL
SELECT DISTINCT r.job_id, 'short_paths'
FROM legacy_repetitions r
ANTI JOIN image_positions i ON i.data_id = r.list_id AND i.pos = r.frame
