-- uses: distinct_changes
SELECT
    day, stage, count(*) AS n_changes,
    count(*) FILTER (epoch_us(logged_at) - epoch_us(updated_date) > 3600000000) AS n_late
FROM distinct_changes
GROUP BY day, stage
