-- uses: legacy_track_rows
SELECT
    job_id,
    count(*) FILTER (origin = 'drawn') AS n_drawn,
    count(*) FILTER (origin = 'carried') AS n_carried,
    count(*) FILTER (origin = 'stray') AS n_stray,
    count(*) FILTER (origin = 'seeded') AS n_seeded,
    count(*) FILTER (outside) AS n_outside
FROM legacy_track_rows
GROUP BY job_id
