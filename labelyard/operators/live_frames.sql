-- Each job's frames that aren't deleted.
-- uses: job_context
SELECT job_id, frame::INTEGER AS frame
FROM (SELECT job_id, deleted, unnest(generate_series(start_frame, stop_frame)) AS frame FROM job_context)
WHERE NOT list_contains(deleted, frame::VARCHAR)
