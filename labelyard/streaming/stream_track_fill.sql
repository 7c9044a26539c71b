-- However the keyframes arrive, the stream ends up with the rows of the batch job.
-- uses: track_fill_intended
SELECT * FROM track_fill_intended
