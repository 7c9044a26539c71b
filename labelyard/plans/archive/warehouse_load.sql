WITH matched AS (
    SELECT
        line_id, export_file,
        regexp_extract(
            line,
            '^([0-9]{1,18})' || repeat(',("(?:[^"]|"")*"|[^,"]*)', 3) || '$',
            ['row_index', 'file_name', 'class', 'points']
        ) AS raw
    FROM warehouse_lines
),
unquoted AS (
    SELECT
        *,
        [
            nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN [raw.file_name, raw.class, raw.points]
        ] AS fields
    FROM matched
    WHERE raw.row_index <> ''
)
SELECT
    line_id, export_file,
    CASE WHEN regexp_full_match(export_file, 'validated_[0-9]{8}\.csv') AND export_file[11:14] <> '0000'
        THEN try_strptime(export_file[11:18], '%Y%m%d')::DATE
    END AS export_date,
    TRY_CAST(raw.row_index AS BIGINT) AS row_index,
    fields[1] AS file_name, fields[2] AS class, fields[3] AS points
FROM unquoted
