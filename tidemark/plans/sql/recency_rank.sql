-- Distinct data-file rows numbered newest first within mode, district and type.
SELECT mode, district, file_type, file_name, last_modified, key, size,
    CAST(row_number() OVER (
        PARTITION BY mode, district, file_type
        ORDER BY last_modified DESC NULLS FIRST, size DESC NULLS FIRST,
                 key ASC NULLS LAST, file_name ASC NULLS LAST) AS INTEGER) AS pos
FROM (SELECT DISTINCT mode, district, file_type, file_name, last_modified, key, size
      FROM file_inventory
      WHERE file_type IN ('student', 'course_grade') AND district IS NOT NULL)
