-- Inventory rows identical in every column and listed at least twice.
SELECT district, file_type, file_name, last_modified, key, size, mode, listed_at, count(*) AS n_copies
FROM file_inventory
GROUP BY ALL
HAVING count(*) >= 2
