WITH busiest AS (
    SELECT device_id, row_number() OVER (ORDER BY count(*) DESC, device_id) AS n
    FROM readings
    GROUP BY device_id
    QUALIFY n <= 3
)
SELECT hour,
       (SELECT device_id FROM busiest WHERE n = 1) AS device_1,
       max(max_temperature::INTEGER) FILTER (n = 1) AS max_temperature_1,
       max(data_points) FILTER (n = 1) AS data_points_1,
       (SELECT device_id FROM busiest WHERE n = 2) AS device_2,
       max(max_temperature::INTEGER) FILTER (n = 2) AS max_temperature_2,
       max(data_points) FILTER (n = 2) AS data_points_2,
       (SELECT device_id FROM busiest WHERE n = 3) AS device_3,
       max(max_temperature::INTEGER) FILTER (n = 3) AS max_temperature_3,
       max(data_points) FILTER (n = 3) AS data_points_3
FROM all_hours JOIN busiest USING (device_id)
GROUP BY hour
