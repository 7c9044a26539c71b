-- uses: distinct_changes
SELECT
    job_id, day + 1 AS run_date, change_id,
    (make_timestamp(epoch_us(logged_at))::DATE - run_date)::INTEGER AS days_late
FROM distinct_changes
QUALIFY row_number() OVER (PARTITION BY job_id, day ORDER BY updated_date DESC, change_id DESC) = 1
    AND op <> 'delete' AND stage = 'acceptance' AND days_late >= 0
