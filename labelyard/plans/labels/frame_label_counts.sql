-- Every live frame of a job with the number of its corrected labels.
-- uses: live_frames, label_table_build
SELECT job_id, frame, count(kind) AS n_labels
FROM live_frames LEFT JOIN label_table_build USING (job_id, frame)
GROUP BY job_id, frame
