-- uses: label_table_build, job_state_merge
SELECT *
FROM label_table_build
WHERE job_id IN (SELECT job_id FROM job_state_merge WHERE stage = 'acceptance')
