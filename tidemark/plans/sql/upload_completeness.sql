-- Uploads per district with the files that each marker closes.
WITH files AS (
    SELECT DISTINCT mode, district, file_type, file_name, last_modified, key, size
    FROM file_inventory
    WHERE file_type IN ('student', 'course_grade') AND district IS NOT NULL AND last_modified IS NOT NULL
),
markers AS (
    SELECT DISTINCT mode, district, last_modified AS closed_at
    FROM file_inventory
    WHERE file_type = 'legacy_transcript' AND district IS NOT NULL AND last_modified IS NOT NULL
),
following AS (
    SELECT f.*, (SELECT min(m.closed_at) FROM markers m
                 WHERE m.mode = f.mode AND m.district = f.district AND m.closed_at > f.last_modified) AS marker
    FROM files f
),
placed AS (
    SELECT *, CASE WHEN (year(marker) - year(last_modified)) * 12 + month(marker) - month(last_modified) <= 6
                   THEN marker END AS closed_at
    FROM following
),
uploads AS (
    SELECT mode, district, closed_at FROM markers
    UNION
    SELECT mode, district, closed_at FROM placed
),
counted AS (
    SELECT u.mode, u.district, u.closed_at,
           count(*) FILTER (WHERE p.file_type = 'student') AS n_students,
           count(*) FILTER (WHERE p.file_type = 'course_grade') AS n_course_grades,
           CAST(coalesce(sum(p.size), 0) AS BIGINT) AS total_size
    FROM uploads u
    LEFT JOIN placed p ON p.mode = u.mode AND p.district = u.district AND p.closed_at IS NOT DISTINCT FROM u.closed_at
    GROUP BY u.mode, u.district, u.closed_at
)
SELECT *, CASE WHEN closed_at IS NULL THEN 'open'
               WHEN n_students > 0 AND n_course_grades > 0 THEN 'complete'
               WHEN n_students + n_course_grades = 0 THEN 'empty'
               ELSE 'partial' END AS status
FROM counted
