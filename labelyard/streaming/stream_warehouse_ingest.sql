-- uses: warehouse_load
SELECT
    export_file,
    count(*) FILTER (line = ',file_name,class,points') AS n_headers,
    count(row_index) AS n_good,
    count(*) - n_headers - n_good AS n_bad,
    n_good - count(DISTINCT row_index) AS n_repeated,
    coalesce(max(row_index) + 1, 0) - count(DISTINCT row_index) AS n_missing
FROM warehouse_lines LEFT JOIN warehouse_load USING (line_id, export_file)
GROUP BY export_file
