-- The frames that the legacy fill visits.
-- uses: legacy_jobs
SELECT job_id, frame
FROM (
    SELECT job_id, deleted, unnest(generate_series(first_frame, last_frame)) AS frame
    FROM legacy_jobs
    WHERE reason IS NULL
)
WHERE NOT list_contains(deleted, frame::VARCHAR)
