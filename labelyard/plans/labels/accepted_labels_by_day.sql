-- uses: job_context, label_table_build
WITH jobs AS (
    SELECT project_id, job_id, make_timestamp(epoch_us(updated_date))::DATE AS day
    FROM job_context
    WHERE stage = 'acceptance' AND updated_date IS NOT NULL AND project_id IS NOT NULL
),
days AS (
    SELECT project_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM jobs
    GROUP BY project_id
),
daily AS (
    SELECT d.project_id, d.day, count(DISTINCT j.job_id) AS n_jobs, count(l.kind) AS n_labels
    FROM days d
    LEFT JOIN jobs j ON j.project_id = d.project_id AND j.day = d.day
    LEFT JOIN label_table_build l ON l.job_id = j.job_id
    GROUP BY d.project_id, d.day
)
SELECT
    *,
    (sum(n_labels) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS n_labels_7d,
    (sum(n_labels) OVER by_day)::BIGINT AS n_labels_total
FROM daily
WINDOW by_day AS (PARTITION BY project_id ORDER BY day)
