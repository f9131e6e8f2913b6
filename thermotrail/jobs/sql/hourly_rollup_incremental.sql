WITH recomputed AS (SELECT * FROM all_hours WHERE coalesce(hour >= (SELECT max(hour) FROM stored_rows), true))
SELECT * FROM recomputed
UNION ALL
SELECT device_id, hour, max_temperature, data_points, distance
FROM stored_rows ANTI JOIN recomputed USING (device_id, hour)
