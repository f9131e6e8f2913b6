SELECT device_id, temperature, location, time
FROM readings
WHERE coalesce(ts >= (SELECT max(hour) FROM stored_rows), true)
