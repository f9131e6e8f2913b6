SELECT device_id, date_trunc('hour', ts) AS hour, count(*) AS points,
       '{"type":"LineString","coordinates":['
       || string_agg('[' || longitude::DECIMAL(9, 6) || ',' || latitude::DECIMAL(9, 6) || ']', ',' ORDER BY epoch_s)
       || ']}' AS geometry
FROM fixes
GROUP BY ALL
HAVING count(*) >= 2
