-- Ledger keys with no inventory row of the same mode and exactly that key.
WITH records AS (
    SELECT 'students' AS ledger, mode, key FROM loaded_students
    UNION ALL
    SELECT 'grades' AS ledger, mode, key FROM loaded_grades
)
SELECT ledger, mode, key, count(*) AS n_records
FROM records r
WHERE key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM file_inventory i WHERE i.mode = r.mode AND i.key = r.key)
GROUP BY ledger, mode, key
