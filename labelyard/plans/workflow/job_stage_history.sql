-- uses: distinct_changes
WITH states AS (
    SELECT *, CASE WHEN op = 'delete' THEN 'deleted' ELSE stage END AS state FROM distinct_changes
),
placed AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY job_id ORDER BY updated_date, change_id) AS place,
        row_number() OVER (PARTITION BY job_id, state ORDER BY updated_date, change_id) AS own_place
    FROM states
)
SELECT
    job_id, row_number() OVER in_order AS version, state,
    min(updated_date) AS valid_from, lead(min(updated_date)) OVER in_order AS valid_to,
    count(*) AS n_changes
FROM placed
GROUP BY job_id, state, place - own_place
WINDOW in_order AS (PARTITION BY job_id ORDER BY min(place))
