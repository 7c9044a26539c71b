-- uses: legacy_labels, job_integrity
SELECT
    run_date,
    count(DISTINCT j.id) AS n_jobs,
    count(DISTINCT f.job_id) AS n_quarantined,
    count(l.job_id) AS n_rows,
    count(DISTINCT nullif(l.file_name, '')) AS n_files
FROM (VALUES (DATE '2024-05-27'), (DATE '2024-05-28')) due (run_date)
LEFT JOIN engine_job j
    ON j.stage = 'acceptance' AND make_timestamp(epoch_us(j.updated_date))::DATE = run_date - 1
LEFT JOIN job_integrity f ON f.job_id = j.id
LEFT JOIN legacy_labels l ON l.job_id = j.id
GROUP BY run_date
