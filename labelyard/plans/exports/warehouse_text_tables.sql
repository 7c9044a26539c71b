-- uses: export_validated, export_all
SELECT
    table_name,
    array_to_string([
        coalesce(replace(replace(replace(replace(f, '\', '\\'), ',', '\,'), chr(10), '\n'), chr(13), '\r'), '\N')
        FOR f IN [file_name, class, points]
    ], ',') AS line
FROM (
    SELECT 'labels' AS table_name, file_name, class, points FROM export_validated
    UNION ALL
    SELECT 'unvalid', file_name, class, points FROM export_all
)
