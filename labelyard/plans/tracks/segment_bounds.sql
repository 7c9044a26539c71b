-- uses: job_context, legacy_jobs, job_integrity
SELECT
    job_id, start_frame, stop_frame, first_frame AS range_start, last_frame AS range_stop,
    len([
        f FOR f IN generate_series(start_frame, stop_frame)
        IF (f BETWEEN first_frame AND last_frame) IS NOT TRUE
    ]) AS n_skipped,
    coalesce(len([
        f FOR f IN generate_series(first_frame, last_frame)
        IF f NOT BETWEEN start_frame AND stop_frame
    ]), 0) AS n_excess,
    faults.reason
FROM job_context
LEFT JOIN (SELECT * FROM legacy_jobs ANTI JOIN job_integrity USING (job_id)) USING (job_id)
LEFT JOIN job_integrity faults USING (job_id)
WHERE has_segment
