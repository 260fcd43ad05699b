-- Distinct data files with no backing marker, and whether any later marker exists at all.
WITH files AS (
    SELECT DISTINCT mode, district, file_type, file_name, last_modified, key, size
    FROM file_inventory
    WHERE file_type IN ('student', 'course_grade') AND district IS NOT NULL AND last_modified IS NOT NULL
),
facts AS (
    SELECT f.*,
        EXISTS (SELECT 1 FROM file_inventory m
                WHERE m.file_type = 'legacy_transcript' AND m.mode = f.mode AND m.district = f.district
                  AND m.last_modified > f.last_modified) AS any_later,
        EXISTS (SELECT 1 FROM file_inventory m
                WHERE m.file_type = 'legacy_transcript' AND m.mode = f.mode AND m.district = f.district
                  AND m.last_modified > f.last_modified
                  AND (year(m.last_modified) - year(f.last_modified)) * 12
                      + month(m.last_modified) - month(f.last_modified) <= 6) AS backed
    FROM files f
)
SELECT mode, district, file_type, file_name, last_modified, key, size,
       CASE WHEN any_later THEN 'marker_too_far' ELSE 'no_later_marker' END AS reason
FROM facts
WHERE NOT backed
