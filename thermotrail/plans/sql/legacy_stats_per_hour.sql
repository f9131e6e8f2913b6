SELECT device_id, date_trunc('hour', ts) AS date_hour, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, round(sum(legacy_angle) * 6371, 2) AS total_distance_km,
       count(*) AS datapointscount
FROM legacy_legs
GROUP BY ALL
