-- Data-file rows whose key no ledger of the same mode holds (NULL matching NULL).
SELECT i.*
FROM file_inventory i
WHERE i.file_type IN ('student', 'course_grade')
  AND NOT EXISTS (
      SELECT 1 FROM (SELECT mode, key FROM loaded_students UNION ALL SELECT mode, key FROM loaded_grades) l
      WHERE l.mode = i.mode AND l.key IS NOT DISTINCT FROM i.key
  )
