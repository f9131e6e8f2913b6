SELECT device_id, min(ts) AS stop_start, max(ts) AS stop_end, count(*) AS fixes,
       arg_min(latitude, epoch_s) AS latitude, arg_min(longitude, epoch_s) AS longitude
FROM (SELECT *, sum(if(step_s <= 300 AND step_m / step_s < 2, 0, 1))
                OVER (PARTITION BY device_id ORDER BY epoch_s) AS run
      FROM steps)
GROUP BY device_id, run
HAVING max(epoch_s) - min(epoch_s) >= 120
