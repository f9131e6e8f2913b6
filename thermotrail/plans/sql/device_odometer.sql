SELECT device_id, day, fixes, day_km, sum(day_km) OVER (PARTITION BY device_id ORDER BY day) AS total_km, top_speed
FROM (SELECT device_id, ts::DATE AS day, count(*) AS fixes, coalesce(sum(step_m), 0) / 1000 AS day_km,
             max(step_m / step_s) AS top_speed
      FROM steps GROUP BY ALL)
