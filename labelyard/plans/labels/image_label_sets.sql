-- uses: label_table_build
SELECT
    i.id AS image_id, i.path AS file_name, count(l.kind) AS n_labels,
    coalesce(
        list(
            {kind: l.kind, source_id: l.source_id, class: l.class, points: l.points}
            ORDER BY l.kind, l.source_id, l.points NULLS FIRST
        ) FILTER (l.kind IS NOT NULL),
        []
    ) AS annotations
FROM engine_image i
LEFT JOIN label_table_build l ON l.image_id = i.id
GROUP BY i.id, i.path
