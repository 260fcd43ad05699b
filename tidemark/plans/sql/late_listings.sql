-- Rows first listed more than 24 hours after their modification time, with the whole days that passed.
SELECT mode, district, file_type, key, last_modified, listed_at,
       CAST(date_sub('day', last_modified, listed_at) AS INTEGER) AS lag_days
FROM file_inventory
WHERE listed_at > last_modified + INTERVAL 1 DAY
