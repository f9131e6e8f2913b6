SELECT DISTINCT device_id, ts AS time, count(temperature) OVER w AS data_points,
       min(temperature) OVER w AS min_temperature, max(temperature) OVER w AS max_temperature,
       avg(temperature) OVER w AS avg_temperature
FROM readings
WINDOW w AS (PARTITION BY device_id ORDER BY epoch_s RANGE BETWEEN 299 PRECEDING AND CURRENT ROW)
