-- uses: archived_label_grid
SELECT
    export_date, file_name, class, points,
    lag(export_date) OVER in_order AS previous_date,
    lag(n_rows) OVER in_order AS n_before,
    n_rows AS n_after
FROM archived_label_grid
WINDOW in_order AS (PARTITION BY file_name, class, points ORDER BY export_date)
QUALIFY n_before <> n_after
