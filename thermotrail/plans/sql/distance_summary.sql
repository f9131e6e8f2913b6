SELECT device_id, hour, printf('%.2f km', round(coalesce(sum(angle), 0) * 6371.009, 2)) AS distance,
       count(angle) AS count
FROM device_hours
LEFT JOIN (SELECT device_id, date_trunc('hour', ts) AS hour, angle FROM legs) USING (device_id, hour)
GROUP BY ALL
