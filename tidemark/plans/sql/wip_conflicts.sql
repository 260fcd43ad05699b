-- Groups where two or more distinct backed files share the newest backed time.
WITH backed AS (
    SELECT DISTINCT f.mode, f.district, f.file_type, f.file_name, f.last_modified, f.key, f.size
    FROM file_inventory f
    WHERE f.file_type IN ('student', 'course_grade') AND f.district IS NOT NULL AND f.last_modified IS NOT NULL
      AND EXISTS (
          SELECT 1 FROM file_inventory m
          WHERE m.file_type = 'legacy_transcript' AND m.mode = f.mode AND m.district = f.district
            AND m.last_modified > f.last_modified
            AND (year(m.last_modified) - year(f.last_modified)) * 12
                + month(m.last_modified) - month(f.last_modified) <= 6)
),
newest AS (
    SELECT mode, district, file_type, max(last_modified) AS latest_modified FROM backed GROUP BY ALL
)
SELECT n.mode, n.district, n.file_type, n.latest_modified, count(*) AS n_candidates
FROM newest n JOIN backed b
  ON b.mode = n.mode AND b.district = n.district AND b.file_type = n.file_type
 AND b.last_modified = n.latest_modified
GROUP BY ALL
HAVING count(*) >= 2
