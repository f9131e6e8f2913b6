SELECT hour AS time, device_id, max_temperature::INTEGER AS max_temperature, data_points FROM all_hours
