SELECT ts AS time, device_id, avg(temperature) AS temperature
FROM readings
WHERE temperature IS NOT NULL AND epoch_s > (SELECT max(epoch_s) - 300 FROM readings)
GROUP BY ts, device_id
