WITH compared AS (
    SELECT device_id, hour, e.max_temperature, coalesce(e.data_points, 0) AS data_points,
           coalesce(e.distance, 0) AS distance, count(s.id) AS stored_rows,
           bool_and(s.max_temperature IS NOT DISTINCT FROM e.max_temperature
                    AND s.data_points IS NOT DISTINCT FROM coalesce(e.data_points, 0)
                    AND coalesce(abs(s.distance - coalesce(e.distance, 0)) <= 1, false)) AS agrees
    FROM reported_hours e FULL JOIN stored_rows s USING (device_id, hour)
    WHERE hour BETWEEN (SELECT min(hour) FROM reported_hours) AND (SELECT max(hour) FROM stored_rows)
    GROUP BY ALL
)
SELECT device_id, hour,
       CASE stored_rows WHEN 0 THEN 'missing' WHEN 1 THEN 'differs' ELSE 'duplicated' END AS problem,
       stored_rows, max_temperature, data_points, distance
FROM compared
WHERE stored_rows != 1 OR NOT agrees
