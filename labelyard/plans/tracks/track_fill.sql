-- uses: legacy_track_rows
SELECT job_id, path, name, track_id, points, outside, frame FROM legacy_track_rows
