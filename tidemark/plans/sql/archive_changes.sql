-- Distinct archive rows of the three known types with no equal row in the earlier snapshot.
SELECT district, file_type, file_name, last_modified, key, size
FROM file_inventory
WHERE mode = 'archive' AND file_type IN ('student', 'course_grade', 'legacy_transcript')
EXCEPT
SELECT district, file_type, file_name, last_modified, key, size
FROM file_inventory_prior
WHERE file_type IN ('student', 'course_grade', 'legacy_transcript')
