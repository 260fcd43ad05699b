-- Incremental manifest of the archive listing against the earlier snapshot,
-- written with EXCEPT, EXISTS and row_number() instead of the Spark plan's
-- aggregates.
WITH current_rows AS (
    SELECT district, file_type, file_name, last_modified, key, size
    FROM file_inventory
    WHERE mode = 'archive'
      AND file_type IN ('student', 'course_grade', 'legacy_transcript')
),
previous_rows AS (
    SELECT district, file_type, file_name, last_modified, key, size
    FROM file_inventory_prior
    WHERE file_type IN ('student', 'course_grade', 'legacy_transcript')
),
changes AS (
    SELECT * FROM current_rows
    EXCEPT
    SELECT * FROM previous_rows
),
qualifying AS (
    SELECT c.*
    FROM changes c
    WHERE (c.file_type = 'student'
           AND (c.district IS NULL
                OR EXISTS (SELECT 1 FROM changes m
                           WHERE m.file_type = 'legacy_transcript' AND m.district = c.district)))
       OR (c.file_type = 'course_grade'
           AND EXISTS (SELECT 1 FROM changes m
                       WHERE m.file_type = 'legacy_transcript' AND m.district = c.district
                         AND m.last_modified > c.last_modified))
),
ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY district, file_type
            ORDER BY last_modified DESC NULLS FIRST, size DESC NULLS FIRST,
                     key ASC NULLS LAST, file_name ASC NULLS LAST
        ) AS pos
    FROM qualifying
)
SELECT district, file_name, file_type, last_modified, key
FROM ranked
WHERE pos = 1 AND last_modified IS NOT NULL
