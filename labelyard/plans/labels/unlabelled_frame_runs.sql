-- uses: frame_label_counts
SELECT job_id, min(frame) AS first_frame, max(frame) AS last_frame, count(*) AS n_frames
FROM (
    SELECT *, sum(n_labels) OVER (PARTITION BY job_id ORDER BY frame) AS labels_so_far
    FROM frame_label_counts
)
WHERE n_labels = 0
GROUP BY job_id, labels_so_far
