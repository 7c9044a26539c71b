-- uses: label_table_build
WITH shown AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY project_id, class) AS n_class,
        count(DISTINCT image_id) OVER (PARTITION BY project_id) AS n_project
    FROM (SELECT DISTINCT project_id, image_id, class FROM label_table_build)
    WHERE project_id IS NOT NULL AND class IS NOT NULL
)
SELECT
    project_id, a.class AS class_a, b.class AS class_b, count(*) AS n_images,
    count(*)::DOUBLE * a.n_project / (a.n_class::DOUBLE * b.n_class) AS lift
FROM shown a JOIN shown b USING (project_id, image_id)
WHERE a.class < b.class
GROUP BY project_id, a.class, b.class, a.n_project, a.n_class, b.n_class
