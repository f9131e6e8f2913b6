SELECT * FROM all_hours WHERE hour >= TIMESTAMP '2024-02-26 06:00:00' AND hour < TIMESTAMP '2024-02-28 06:00:00'
UNION ALL
SELECT device_id, hour, max_temperature, data_points, distance
FROM stored_rows
WHERE hour IS NULL OR hour < TIMESTAMP '2024-02-26 06:00:00' OR hour >= TIMESTAMP '2024-02-28 06:00:00'
