-- Versions of every archive object over the earlier snapshot and the current listing.
WITH current_rows AS (
    SELECT DISTINCT key, last_modified, size FROM file_inventory WHERE mode = 'archive' AND key IS NOT NULL
),
versions AS (
    SELECT *, 1 AS listed FROM current_rows
    UNION ALL
    SELECT *, 0 AS listed FROM (
        SELECT key, last_modified, size FROM file_inventory_prior WHERE key IS NOT NULL
        EXCEPT
        SELECT * FROM current_rows
    )
),
numbered AS (
    SELECT *, row_number() OVER o AS version_no, lead(last_modified) OVER o AS following
    FROM versions
    WINDOW o AS (PARTITION BY key ORDER BY last_modified ASC NULLS FIRST, listed, size ASC NULLS FIRST)
),
judged AS (
    SELECT n.*, CASE
        WHEN NOT EXISTS (SELECT 1 FROM current_rows c WHERE c.key = n.key) THEN 'deleted'
        WHEN version_no = (SELECT max(x.version_no) FROM numbered x WHERE x.key = n.key AND x.listed = 1) THEN 'current'
        ELSE 'replaced' END AS status
    FROM numbered n
)
SELECT key, CAST(version_no AS INTEGER) AS version_no, last_modified, size,
       CASE WHEN status <> 'current' THEN following END AS replaced_at, status
FROM judged
