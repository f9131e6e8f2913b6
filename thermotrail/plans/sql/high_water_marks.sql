SELECT device_id, stored_until, mark,
       count(ts) FILTER (mark IS NULL OR ts >= mark) AS pending,
       count(ts) FILTER (ts < mark AND (stored_until IS NULL OR ts >= stored_until + INTERVAL 1 HOUR)) AS skipped
FROM readings
FULL JOIN (SELECT device_id, max(hour) AS stored_until FROM stored_rows GROUP BY device_id) USING (device_id),
     (SELECT max(hour) AS mark FROM stored_rows)
GROUP BY ALL
