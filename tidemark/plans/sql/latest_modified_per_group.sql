-- Rows and latest modification time per mode, district and data file type.
SELECT mode, district, file_type, count(*) AS n_rows, max(last_modified) AS latest_modified
FROM file_inventory
WHERE file_type IN ('student', 'course_grade') AND district IS NOT NULL
GROUP BY mode, district, file_type
