-- Groups whose newest data file is not backed by a marker while an older file is,
-- so the manifest chooses the older one.
WITH files AS (
    SELECT DISTINCT mode, district, file_type, file_name, last_modified, key, size
    FROM file_inventory
    WHERE file_type IN ('student', 'course_grade') AND district IS NOT NULL AND last_modified IS NOT NULL
      AND district NOT IN ('opsadmin', 'opsunifiedadmin')
),
backed AS (
    SELECT f.* FROM files f
    WHERE EXISTS (
        SELECT 1 FROM file_inventory m
        WHERE m.file_type = 'legacy_transcript' AND m.mode = f.mode AND m.district = f.district
          AND m.last_modified > f.last_modified
          AND (year(m.last_modified) - year(f.last_modified)) * 12
              + month(m.last_modified) - month(f.last_modified) <= 6)
),
newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY mode, district, file_type
            ORDER BY last_modified DESC NULLS FIRST, size DESC NULLS FIRST, key ASC NULLS LAST,
                     file_name ASC NULLS LAST) AS pos
        FROM files) WHERE pos = 1
),
chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY mode, district, file_type
            ORDER BY last_modified DESC NULLS FIRST, size DESC NULLS FIRST, key ASC NULLS LAST,
                     file_name ASC NULLS LAST) AS pos
        FROM backed) WHERE pos = 1
)
SELECT n.mode, n.district, n.file_type, n.key AS newest_key, n.last_modified AS newest_modified,
       c.key AS chosen_key, c.last_modified AS chosen_modified
FROM newest n JOIN chosen c ON c.mode = n.mode AND c.district = n.district AND c.file_type = n.file_type
WHERE NOT (n.key IS NOT DISTINCT FROM c.key AND n.last_modified IS NOT DISTINCT FROM c.last_modified
           AND n.file_name IS NOT DISTINCT FROM c.file_name AND n.size IS NOT DISTINCT FROM c.size)
