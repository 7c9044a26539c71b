SELECT
    t.job_id, k.frame, count(*) AS n_keyframes,
    coalesce(list_sort(list(DISTINCT t.id) FILTER (NOT k.outside)), []) AS visible_tracks,
    coalesce(list_sort(list(DISTINCT t.id) FILTER (k.outside)), []) AS leaving_tracks
FROM engine_trackedshape k
JOIN engine_labeledtrack t ON t.id = k.track_id
GROUP BY t.job_id, k.frame
