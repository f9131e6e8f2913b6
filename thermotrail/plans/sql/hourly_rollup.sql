SELECT device_id, hour, max_temperature, data_points, distance FROM all_hours
