-- Stored file types that become a known type only after trimming edge white space and lower-casing.
WITH counted AS (
    SELECT file_type, lower(regexp_replace(file_type, '^\s+|\s+$', '', 'g')) AS normalized, count(*) AS n_rows
    FROM file_inventory
    WHERE file_type IS NOT NULL AND file_type NOT IN ('student', 'course_grade', 'legacy_transcript')
    GROUP BY file_type
)
SELECT file_type, normalized, n_rows
FROM counted
WHERE normalized IN ('student', 'course_grade', 'legacy_transcript')
