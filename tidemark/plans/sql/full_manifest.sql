-- Full manifest of every mode, written independently of the Spark plan:
-- markers are matched with EXISTS and the winner is a row_number() = 1.
WITH files AS (
    SELECT DISTINCT mode, district, file_type, file_name, last_modified, key, size
    FROM file_inventory
    WHERE file_type IN ('student', 'course_grade')
      AND district IS NOT NULL
      AND last_modified IS NOT NULL
),
backed AS (
    SELECT f.*
    FROM files f
    WHERE EXISTS (
        SELECT 1
        FROM file_inventory m
        WHERE m.file_type = 'legacy_transcript'
          AND m.mode = f.mode
          AND m.district = f.district
          AND m.last_modified > f.last_modified
          AND (year(m.last_modified) - year(f.last_modified)) * 12
              + month(m.last_modified) - month(f.last_modified) <= 6
    )
),
ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY mode, district, file_type
            ORDER BY last_modified DESC NULLS FIRST, size DESC NULLS FIRST,
                     key ASC NULLS LAST, file_name ASC NULLS LAST
        ) AS pos
    FROM backed
),
loaded AS (
    SELECT mode, key FROM loaded_students
    UNION ALL
    SELECT mode, key FROM loaded_grades
)
SELECT r.mode AS bucket_type, r.district, r.file_name, r.file_type, r.last_modified, r.key
FROM ranked r
WHERE r.pos = 1
  AND r.district NOT IN ('opsadmin', 'opsunifiedadmin')
  AND NOT EXISTS (
      SELECT 1 FROM loaded l
      WHERE l.mode = r.mode AND l.key IS NOT DISTINCT FROM r.key
  )
