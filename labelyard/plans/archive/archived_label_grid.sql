-- How often each archived label occurs on each export date, absences included.
-- uses: warehouse_load
WITH dated AS (SELECT * FROM warehouse_load WHERE export_date IS NOT NULL),
occurrences AS (
    SELECT
        file_name, class, points, list(export_date) AS dates,
        (SELECT list(DISTINCT export_date) FROM dated) AS all_dates
    FROM dated
    GROUP BY file_name, class, points
)
SELECT file_name, class, points, export_date, len([d FOR d IN dates IF d = export_date]) AS n_rows
FROM (SELECT *, unnest(all_dates) AS export_date FROM occurrences)
