-- Keys listed under two or more modes, with the sorted distinct modes.
SELECT key, count(DISTINCT mode) AS n_modes, list_sort(list(DISTINCT mode)) AS modes
FROM file_inventory
WHERE key IS NOT NULL
GROUP BY key
HAVING count(DISTINCT mode) >= 2
