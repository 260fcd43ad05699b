-- Data files older than the newest one of their mode, district and type.
WITH files AS (
    SELECT DISTINCT mode, district, file_type, file_name, last_modified, key, size
    FROM file_inventory
    WHERE file_type IN ('student', 'course_grade') AND district IS NOT NULL AND last_modified IS NOT NULL
),
dated AS (SELECT *, max(last_modified) OVER (PARTITION BY mode, district, file_type) AS newest FROM files)
SELECT *, CAST(date_diff('day', last_modified, newest) AS INTEGER) AS days_behind
FROM dated WHERE last_modified < newest
