-- uses: export_validated
WITH numbered AS (
    SELECT
        row_number() OVER (ORDER BY file_name NULLS FIRST, class NULLS FIRST, points NULLS FIRST)
            AS line_no,
        [
            CASE
                WHEN regexp_matches(f, '[,"\r\n]') THEN '"' || replace(f, '"', '""') || '"'
                ELSE coalesce(f, '')
            END
            FOR f IN [file_name, class, points]
        ] AS fields
    FROM export_validated
)
SELECT 0::BIGINT AS line_no, ',file_name,class,points' AS line
UNION ALL
SELECT line_no, (line_no - 1)::VARCHAR || ',' || array_to_string(fields, ',') FROM numbered
