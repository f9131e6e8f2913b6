WITH marked AS (
    SELECT *, temperature = lag(temperature) OVER w AND epoch_s - lag(epoch_s) OVER w <= 300 AS continues
    FROM points
    WINDOW w AS (PARTITION BY device_id ORDER BY epoch_s)
)
SELECT device_id, min(ts) AS run_start, max(ts) AS run_end, temperature, count(*) AS points
FROM (SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY device_id ORDER BY epoch_s) AS run FROM marked)
GROUP BY device_id, run, temperature
HAVING max(epoch_s) - min(epoch_s) >= 600
