WITH named AS (
    SELECT DISTINCT id AS data_id, TRY_CAST(element AS INTEGER) AS frame
    FROM (SELECT id, trim(unnest(string_split(deleted_frames, ',')), ' ') AS element FROM engine_data)
    WHERE regexp_full_match(element, '0|[1-9][0-9]{0,8}')
)
SELECT data_id, min(frame) AS first_frame, max(frame) AS last_frame, count(*) AS n_frames
FROM (SELECT *, frame - row_number() OVER (PARTITION BY data_id ORDER BY frame) AS run FROM named)
GROUP BY data_id, run
