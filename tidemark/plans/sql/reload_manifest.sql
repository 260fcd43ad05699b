-- Loaded files to load again: replaced since their last load, or cut short in it.
WITH records AS (
    SELECT mode, key, load_id, record_no, loaded_at FROM loaded_students
    UNION ALL
    SELECT mode, key, load_id, record_no, loaded_at FROM loaded_grades
),
loads AS (
    SELECT mode, key, load_id, min(loaded_at) AS loaded_at, count(DISTINCT record_no) AS n_records
    FROM records WHERE key IS NOT NULL
    GROUP BY mode, key, load_id
),
last_loads AS (
    SELECT * FROM loads QUALIFY row_number() OVER (PARTITION BY mode, key ORDER BY loaded_at DESC, load_id DESC) = 1
),
versions AS (
    SELECT f.mode, f.key, max(f.last_modified) AS newest_version
    FROM file_inventory f
    WHERE f.file_type IN ('student', 'course_grade') AND f.district NOT IN ('opsadmin', 'opsunifiedadmin')
      AND EXISTS (
        SELECT 1 FROM file_inventory m
        WHERE m.file_type = 'legacy_transcript' AND m.mode = f.mode AND m.district = f.district
          AND m.last_modified > f.last_modified
          AND (year(m.last_modified) - year(f.last_modified)) * 12 + month(m.last_modified) - month(f.last_modified) <= 6)
    GROUP BY f.mode, f.key
),
judged AS (
    SELECT v.mode, v.key, CASE
        WHEN v.newest_version > l.loaded_at THEN 'replaced'
        WHEN EXISTS (SELECT 1 FROM loads o WHERE o.mode = v.mode AND o.key = v.key
                     AND o.loaded_at >= v.newest_version AND o.n_records > l.n_records) THEN 'short' END AS reason,
        v.newest_version, l.loaded_at, l.n_records
    FROM versions v JOIN last_loads l ON l.mode = v.mode AND l.key = v.key
)
SELECT * FROM judged WHERE reason IS NOT NULL
