-- Rows per mode and district, and the size of the district's full outer self-join.
SELECT mode, district, count(*) AS n_rows,
       CASE WHEN district IS NULL THEN 2 * count(*) ELSE count(*) * count(*) END AS n_pairs
FROM file_inventory
GROUP BY mode, district
