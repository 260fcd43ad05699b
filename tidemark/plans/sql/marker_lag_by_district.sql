-- Per mode and district: data files whose next later marker is within six
-- month boundaries, beyond them, or missing, and the largest lag.
WITH files AS (
    SELECT DISTINCT mode, district, file_type, file_name, last_modified, key, size
    FROM file_inventory
    WHERE file_type IN ('student', 'course_grade') AND district IS NOT NULL AND last_modified IS NOT NULL
),
lagged AS (
    SELECT f.mode, f.district,
        (SELECT (year(min(m.last_modified)) - year(f.last_modified)) * 12
                + month(min(m.last_modified)) - month(f.last_modified)
         FROM file_inventory m
         WHERE m.file_type = 'legacy_transcript' AND m.mode = f.mode AND m.district = f.district
           AND m.last_modified > f.last_modified) AS months
    FROM files f
)
SELECT mode, district, count(*) AS n_files,
       count(*) FILTER (WHERE months <= 6) AS n_within_limit,
       count(*) FILTER (WHERE months > 6) AS n_beyond_limit,
       count(*) FILTER (WHERE months IS NULL) AS n_no_marker,
       CAST(max(months) AS INTEGER) AS max_months
FROM lagged
GROUP BY mode, district
