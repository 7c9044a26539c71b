-- The change feed without repeats, with the UTC day of each change.
SELECT DISTINCT *, make_timestamp(epoch_us(updated_date))::DATE AS day FROM job_changes
