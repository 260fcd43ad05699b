-- Loads made before a marker that backs the file was listed, every file paired with every marker.
WITH records AS (
    SELECT mode, key, load_id, loaded_at FROM loaded_students
    UNION ALL
    SELECT mode, key, load_id, loaded_at FROM loaded_grades
),
loads AS (
    SELECT mode, key, load_id, min(loaded_at) AS loaded_at, count(*) AS n_records
    FROM records
    WHERE key IS NOT NULL
    GROUP BY mode, key, load_id
),
backed AS (
    SELECT f.mode, f.key, min(m.listed_at) AS backed_at
    FROM file_inventory f
    LEFT JOIN file_inventory m
        ON m.file_type = 'legacy_transcript'
        AND m.mode = f.mode
        AND m.district = f.district
        AND m.last_modified > f.last_modified
        AND (year(m.last_modified) - year(f.last_modified)) * 12
            + month(m.last_modified) - month(f.last_modified) <= 6
    WHERE f.file_type IN ('student', 'course_grade')
    GROUP BY f.mode, f.key
)
SELECT l.mode, l.key, l.load_id, l.loaded_at, l.n_records, b.backed_at
FROM loads l JOIN backed b ON b.mode = l.mode AND b.key = l.key
WHERE b.backed_at IS NULL OR b.backed_at > l.loaded_at
