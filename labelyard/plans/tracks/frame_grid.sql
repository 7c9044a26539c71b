-- uses: live_frames
SELECT job_id, frame, lag(frame) OVER (PARTITION BY job_id ORDER BY frame) AS prev_frame
FROM live_frames
