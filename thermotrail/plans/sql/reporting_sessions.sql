SELECT device_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS readings,
       max(temperature) AS max_temperature,
       coalesce(sum(angle) FILTER (epoch_s - prev_epoch_s <= 300), 0) * 6371.009 AS distance_km
FROM (SELECT *, sum(if(epoch_s - prev_epoch_s <= 300, 0, 1)) OVER (PARTITION BY device_id ORDER BY ordinal) AS session
      FROM legs)
GROUP BY device_id, session
