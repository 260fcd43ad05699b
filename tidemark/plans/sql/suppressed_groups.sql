-- Groups whose newest backed file is already in a ledger of its mode.
WITH backed AS (
    SELECT DISTINCT f.mode, f.district, f.file_type, f.file_name, f.last_modified, f.key, f.size
    FROM file_inventory f
    WHERE f.file_type IN ('student', 'course_grade') AND f.district IS NOT NULL AND f.last_modified IS NOT NULL
      AND f.district NOT IN ('opsadmin', 'opsunifiedadmin')
      AND EXISTS (
          SELECT 1 FROM file_inventory m
          WHERE m.file_type = 'legacy_transcript' AND m.mode = f.mode AND m.district = f.district
            AND m.last_modified > f.last_modified
            AND (year(m.last_modified) - year(f.last_modified)) * 12
                + month(m.last_modified) - month(f.last_modified) <= 6)
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY mode, district, file_type
        ORDER BY last_modified DESC NULLS FIRST, size DESC NULLS FIRST,
                 key ASC NULLS LAST, file_name ASC NULLS LAST) AS pos
    FROM backed
)
SELECT mode, district, file_type, file_name, key, last_modified
FROM ranked r
WHERE pos = 1 AND EXISTS (
    SELECT 1 FROM (SELECT mode, key FROM loaded_students UNION ALL SELECT mode, key FROM loaded_grades) l
    WHERE l.mode = r.mode AND l.key IS NOT DISTINCT FROM r.key)
