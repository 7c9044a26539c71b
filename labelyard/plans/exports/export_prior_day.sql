-- uses: legacy_labels, job_selection
SELECT file_name, class, points, DATE '2024-05-28' AS run_date
FROM legacy_labels JOIN job_selection USING (job_id)
WHERE in_prior_day
