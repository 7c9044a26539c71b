-- uses: archived_label_grid
SELECT
    file_name, class, points,
    min(export_date) AS first_date, max(export_date) AS last_date, count(*) AS n_exports,
    max(export_date) = max(latest_date) AS is_current
FROM (
    SELECT
        *,
        max(export_date) OVER () AS latest_date,
        count(*) FILTER (n_rows = 0)
            OVER (PARTITION BY file_name, class, points ORDER BY export_date) AS absences
    FROM archived_label_grid
)
WHERE n_rows > 0
GROUP BY file_name, class, points, absences
