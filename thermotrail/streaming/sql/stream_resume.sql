SELECT device_id, ts::DATE AS day, count(*) AS readings, min(ts) AS first_time, max(ts) AS last_time,
       avg(temperature) AS avg_temperature, max(height) AS max_height
FROM flight_readings
GROUP BY ALL
