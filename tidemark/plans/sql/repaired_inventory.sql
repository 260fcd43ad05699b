-- The inventory with file types and districts that differ only in letter case or edge white space put right.
WITH named AS (
    SELECT *, nullif(regexp_extract(key, '^inbound/([^/]+)/', 1), '') AS named,
           lower(trim(file_type, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')) AS bare_type,
           lower(trim(district, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')) AS bare_district
    FROM file_inventory
),
mended AS (
    SELECT *,
        CASE WHEN bare_type IN ('student', 'course_grade', 'legacy_transcript') THEN bare_type ELSE file_type END AS new_type,
        CASE WHEN named IS NULL THEN district
             WHEN district IS NULL THEN named
             WHEN bare_district = lower(trim(named, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')) THEN named
             ELSE district END AS new_district
    FROM named
)
SELECT new_district AS district, new_type AS file_type, file_name, last_modified, key, size, mode, listed_at,
       new_district IS DISTINCT FROM district OR new_type IS DISTINCT FROM file_type AS repaired
FROM mended
