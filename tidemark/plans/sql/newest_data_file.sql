-- Newest data file per mode, district and type, ignoring markers and ledgers.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY mode, district, file_type
        ORDER BY last_modified DESC NULLS FIRST, size DESC NULLS FIRST,
                 key ASC NULLS LAST, file_name ASC NULLS LAST) AS pos
    FROM (SELECT DISTINCT mode, district, file_type, file_name, last_modified, key, size
          FROM file_inventory
          WHERE file_type IN ('student', 'course_grade') AND district IS NOT NULL
            AND last_modified IS NOT NULL)
)
SELECT mode, district, file_type, file_name, key, last_modified, size FROM ranked WHERE pos = 1
