-- Where every data file stands; the winner of a group is chosen before districts or ledgers drop any.
WITH files AS (
    SELECT DISTINCT mode, district, file_type, file_name, last_modified, key, size
    FROM file_inventory
    WHERE file_type IN ('student', 'course_grade')
),
rated AS (
    SELECT f.*, EXISTS (
        SELECT 1 FROM file_inventory m
        WHERE m.file_type = 'legacy_transcript' AND m.mode = f.mode AND m.district = f.district
          AND m.last_modified > f.last_modified
          AND (year(m.last_modified) - year(f.last_modified)) * 12 + month(m.last_modified) - month(f.last_modified) <= 6
    ) AS backed
    FROM files f
),
placed AS (
    SELECT *, row_number() OVER g AS pos, first_value(key) OVER g AS first_key
    FROM rated
    WINDOW g AS (PARTITION BY mode, district, file_type, backed
                 ORDER BY last_modified DESC NULLS FIRST, size DESC NULLS FIRST, key ASC NULLS LAST, file_name ASC NULLS LAST)
),
loaded AS (
    SELECT DISTINCT mode, key FROM (SELECT mode, key FROM loaded_students UNION ALL SELECT mode, key FROM loaded_grades)
),
judged AS (
    SELECT p.*, CASE
        WHEN EXISTS (SELECT 1 FROM loaded l WHERE l.mode = p.mode AND l.key IS NOT DISTINCT FROM p.key) THEN 'loaded'
        WHEN district IS NULL OR last_modified IS NULL THEN 'unusable'
        WHEN district IN ('opsadmin', 'opsunifiedadmin') THEN 'excluded'
        WHEN NOT backed THEN 'waiting'
        WHEN pos = 1 THEN 'next'
        ELSE 'overtaken' END AS status
    FROM placed p
)
SELECT mode, district, file_type, file_name, last_modified, key, size, status,
       CASE WHEN status = 'overtaken' THEN first_key END AS winner_key
FROM judged
