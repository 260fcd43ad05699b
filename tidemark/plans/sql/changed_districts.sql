-- Changed archive rows per district and type (NULL districts one group).
WITH changes AS (
    SELECT district, file_type, file_name, last_modified, key, size
    FROM file_inventory
    WHERE mode = 'archive' AND file_type IN ('student', 'course_grade', 'legacy_transcript')
    EXCEPT
    SELECT district, file_type, file_name, last_modified, key, size
    FROM file_inventory_prior
    WHERE file_type IN ('student', 'course_grade', 'legacy_transcript')
)
SELECT district,
       count(*) FILTER (WHERE file_type = 'student') AS n_students,
       count(*) FILTER (WHERE file_type = 'course_grade') AS n_course_grades,
       count(*) FILTER (WHERE file_type = 'legacy_transcript') AS n_markers
FROM changes
GROUP BY district
