-- For each distinct data file, the earliest later marker of its mode and
-- district and the calendar-month boundaries to it.
WITH files AS (
    SELECT DISTINCT mode, district, file_type, file_name, last_modified, key, size
    FROM file_inventory
    WHERE file_type IN ('student', 'course_grade') AND district IS NOT NULL AND last_modified IS NOT NULL
),
nxt AS (
    SELECT f.*, (
        SELECT min(m.last_modified) FROM file_inventory m
        WHERE m.file_type = 'legacy_transcript' AND m.mode = f.mode AND m.district = f.district
          AND m.last_modified > f.last_modified
    ) AS next_marker
    FROM files f
)
SELECT *, CAST((year(next_marker) - year(last_modified)) * 12
               + month(next_marker) - month(last_modified) AS INTEGER) AS months
FROM nxt
