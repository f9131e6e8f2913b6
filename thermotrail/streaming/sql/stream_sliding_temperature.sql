SELECT device_id, date_trunc('minute', ts) + to_minutes(ahead) AS window_end, count(*) AS data_points,
       avg(temperature) AS avg_temperature, max(temperature) AS max_temperature
FROM readings, generate_series(1, 5) AS minutes(ahead)
WHERE temperature IS NOT NULL
GROUP BY ALL
