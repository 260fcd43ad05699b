-- Changed archive rows numbered oldest first within each district (NULL districts one group).
WITH changes AS (
    SELECT district, file_type, file_name, last_modified, key, size
    FROM file_inventory
    WHERE mode = 'archive' AND file_type IN ('student', 'course_grade', 'legacy_transcript')
    EXCEPT
    SELECT district, file_type, file_name, last_modified, key, size
    FROM file_inventory_prior
    WHERE file_type IN ('student', 'course_grade', 'legacy_transcript')
)
SELECT *, CAST(row_number() OVER (
    PARTITION BY district
    ORDER BY last_modified ASC NULLS LAST, size DESC NULLS FIRST,
             key ASC NULLS LAST, file_name ASC NULLS LAST, file_type ASC NULLS LAST) AS INTEGER) AS rank_row
FROM changes
