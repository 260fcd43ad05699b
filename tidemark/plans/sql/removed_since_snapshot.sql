-- Distinct rows of the earlier snapshot that the current archive listing no longer has.
SELECT district, file_type, file_name, last_modified, key, size
FROM file_inventory_prior
WHERE file_type IN ('student', 'course_grade', 'legacy_transcript')
EXCEPT
SELECT district, file_type, file_name, last_modified, key, size
FROM file_inventory
WHERE mode = 'archive' AND file_type IN ('student', 'course_grade', 'legacy_transcript')
