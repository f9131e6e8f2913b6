WITH marked AS (
    SELECT *, temperature > 40 AND epoch_s - lag(epoch_s) OVER (PARTITION BY device_id ORDER BY epoch_s) <= 300
              AS continues
    FROM points
),
alarmed AS (
    SELECT *
    FROM (SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY device_id ORDER BY epoch_s) AS run FROM marked)
    QUALIFY max(temperature) OVER (PARTITION BY device_id, run ORDER BY epoch_s) >= 45
)
SELECT device_id, min(ts) AS episode_start, max(ts) AS episode_end, count(*) AS points,
       max(temperature) AS peak_temperature, first(ts ORDER BY temperature DESC, ts) AS peak_time
FROM alarmed
GROUP BY device_id, run
