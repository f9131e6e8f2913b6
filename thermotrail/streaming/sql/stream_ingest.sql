SELECT device_id, ts, ts::DATE AS day, temperature, latitude, longitude FROM readings
