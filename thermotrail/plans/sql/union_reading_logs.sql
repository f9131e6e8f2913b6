SELECT source, device_id, ts, temperature, air_pressure, height, wind_speed, latitude, longitude
FROM all_readings
