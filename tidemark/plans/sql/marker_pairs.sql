-- Each data file with every distinct marker time that backs it.
SELECT DISTINCT f.mode, f.district, f.file_type, f.file_name, f.last_modified, f.key, f.size,
       m.last_modified AS legacy_date
FROM file_inventory f
JOIN file_inventory m
  ON m.mode = f.mode AND m.district = f.district AND m.file_type = 'legacy_transcript'
WHERE f.file_type IN ('student', 'course_grade')
  AND f.district IS NOT NULL
  AND m.last_modified > f.last_modified
  AND (year(m.last_modified) - year(f.last_modified)) * 12
      + month(m.last_modified) - month(f.last_modified) <= 6
