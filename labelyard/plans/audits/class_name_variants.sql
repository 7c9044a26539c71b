WITH used AS (
    SELECT
        l.id AS label_id, l.name,
        regexp_replace(trim(lower(nfc_normalize(l.name)), ' '), ' +', ' ', 'g') AS folded,
        (SELECT count(*) FROM engine_labeledshape WHERE label_id = l.id)
            + (SELECT count(*) FROM engine_labeledtrack WHERE label_id = l.id) AS n_uses
    FROM engine_label l
    WHERE l.name IS NOT NULL
),
preferred AS (
    SELECT folded, name AS preferred_name
    FROM used
    GROUP BY folded, name
    QUALIFY row_number() OVER (PARTITION BY folded ORDER BY sum(n_uses) DESC, name) = 1
)
SELECT label_id, name, folded, n_uses, preferred_name FROM used JOIN preferred USING (folded)
