-- Changed data files paired with changed markers: students with any marker of
-- their district, grades with later ones, NULL-district students alone.
WITH changes AS (
    SELECT district, file_type, file_name, last_modified, key, size
    FROM file_inventory
    WHERE mode = 'archive' AND file_type IN ('student', 'course_grade', 'legacy_transcript')
    EXCEPT
    SELECT district, file_type, file_name, last_modified, key, size
    FROM file_inventory_prior
    WHERE file_type IN ('student', 'course_grade', 'legacy_transcript')
)
SELECT DISTINCT c.district, c.file_type, c.file_name, c.last_modified, c.key, c.size, m.last_modified AS legacy_date
FROM changes c JOIN changes m ON m.file_type = 'legacy_transcript' AND m.district = c.district
WHERE c.file_type = 'student'
   OR (c.file_type = 'course_grade' AND m.last_modified > c.last_modified)
UNION
SELECT district, file_type, file_name, last_modified, key, size, NULL::TIMESTAMP AS legacy_date
FROM changes WHERE file_type = 'student' AND district IS NULL
