-- Distinct data files that a completion marker backs, per mode (strictly
-- later marker, at most 6 calendar-month boundaries later).
SELECT DISTINCT f.mode, f.district, f.file_type, f.file_name, f.last_modified, f.key, f.size
FROM file_inventory f
WHERE f.file_type IN ('student', 'course_grade')
  AND f.district IS NOT NULL
  AND f.last_modified IS NOT NULL
  AND EXISTS (
      SELECT 1 FROM file_inventory m
      WHERE m.file_type = 'legacy_transcript'
        AND m.mode = f.mode AND m.district = f.district
        AND m.last_modified > f.last_modified
        AND (year(m.last_modified) - year(f.last_modified)) * 12
            + month(m.last_modified) - month(f.last_modified) <= 6
  )
