-- Files whose records were loaded in two or more load runs.
WITH records AS (
    SELECT 'students' AS ledger, mode, key, load_id, loaded_at FROM loaded_students
    UNION ALL
    SELECT 'grades' AS ledger, mode, key, load_id, loaded_at FROM loaded_grades
)
SELECT ledger, mode, key, count(DISTINCT load_id) AS n_loads,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM records
WHERE key IS NOT NULL
GROUP BY ledger, mode, key
HAVING count(DISTINCT load_id) >= 2
