-- uses: job_context, frame_label_counts
SELECT
    job_id,
    count(frame) AS n_live,
    count(frame) FILTER (f.n_labels > 0) AS n_labelled,
    coalesce(sum(f.n_labels), 0)::BIGINT AS n_labels,
    n_labelled / nullif(n_live, 0) AS coverage
FROM job_context LEFT JOIN frame_label_counts f USING (job_id)
WHERE has_segment
GROUP BY job_id
