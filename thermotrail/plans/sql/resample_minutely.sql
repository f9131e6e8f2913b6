WITH minutes AS (
    SELECT device_id, unnest(generate_series(date_trunc('minute', min(ts)), max(ts), INTERVAL 1 MINUTE)) AS minute
    FROM readings
    GROUP BY device_id
)
SELECT minute AS time, device_id, max(temperature) AS max_temperature, count(temperature) AS data_points
FROM minutes
LEFT JOIN (SELECT device_id, date_trunc('minute', ts) AS minute, temperature FROM readings) USING (device_id, minute)
GROUP BY ALL
