-- Changed data files with each type of changed file in their district: students
-- with any, grades with later ones; only completion markers make them valid.
WITH changes AS (
    SELECT district, file_type, file_name, last_modified, key, size
    FROM file_inventory
    WHERE mode = 'archive' AND file_type IN ('student', 'course_grade', 'legacy_transcript')
    EXCEPT
    SELECT district, file_type, file_name, last_modified, key, size
    FROM file_inventory_prior
    WHERE file_type IN ('student', 'course_grade', 'legacy_transcript')
),
ranks AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY district
        ORDER BY last_modified ASC NULLS LAST, size DESC NULLS FIRST,
                 key ASC NULLS LAST, file_name ASC NULLS LAST, file_type ASC NULLS LAST) AS INTEGER) AS rank_row
    FROM changes
)
SELECT c.district, c.file_type, c.file_name, c.last_modified, c.key, c.size,
       r.file_type AS partner_type, max(r.rank_row) AS rank_row,
       CASE WHEN r.file_type <> 'legacy_transcript' THEN 'invalid' ELSE 'valid' END AS is_transcript
FROM changes c LEFT JOIN ranks r ON r.district = c.district
WHERE c.file_type = 'student' OR (c.file_type = 'course_grade' AND c.last_modified < r.last_modified)
GROUP BY ALL
