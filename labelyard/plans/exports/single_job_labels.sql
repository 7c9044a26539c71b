-- uses: legacy_labels
SELECT *
FROM legacy_labels
WHERE job_id = (
    SELECT j.id
    FROM engine_job j LEFT JOIN engine_labeledshape s ON s.job_id = j.id
    GROUP BY j.id
    ORDER BY count(s.id) DESC, j.id
    LIMIT 1
)
