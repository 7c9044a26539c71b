-- uses: track_grid
SELECT DISTINCT g.job_id, g.track_id, g.frame, k.points, g.key_frame
FROM track_grid g
JOIN engine_trackedshape k ON k.track_id = g.track_id AND k.frame = g.key_frame
WHERE NOT k.outside
