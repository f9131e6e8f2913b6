SELECT device_id, epoch_s, ts, strftime(ts, '%Y-%m-%d %H:%M:%S') AS time_text, temperature, latitude, longitude
FROM readings
