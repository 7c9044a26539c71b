-- uses: export_all, export_validated
SELECT a.file_name, a.class, a.points, count(*) AS n_rows
FROM export_all a
ANTI JOIN export_validated v
    ON v.file_name IS NOT DISTINCT FROM a.file_name
    AND v.class IS NOT DISTINCT FROM a.class
    AND v.points IS NOT DISTINCT FROM a.points
GROUP BY ALL
