-- Every inventory row with the first reason a manifest must ignore it (NULL when usable).
SELECT mode, district, file_type, key, last_modified,
    CASE WHEN file_type IS NULL OR file_type NOT IN ('student', 'course_grade', 'legacy_transcript') THEN 'unknown_type'
         WHEN district IS NULL THEN 'null_district'
         WHEN last_modified IS NULL THEN 'null_time'
    END AS reason
FROM file_inventory
