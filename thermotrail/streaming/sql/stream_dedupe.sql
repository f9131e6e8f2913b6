SELECT DISTINCT device_id, measured_at, temperature, latitude, longitude FROM valid_messages
