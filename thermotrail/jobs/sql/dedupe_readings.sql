SELECT device_id, time, first(temperature ORDER BY location NULLS LAST, temperature NULLS LAST) AS temperature,
       min(location) AS location, count(*) AS copies, count(DISTINCT (temperature, location)) AS variants
FROM readings
GROUP BY device_id, time
