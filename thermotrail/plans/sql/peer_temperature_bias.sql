WITH offsets AS (
    SELECT device_id, mean - median(mean) OVER w AS difference
    FROM (SELECT device_id, epoch_s // 3600 AS hour, floor(latitude)::INTEGER AS y,
                 floor(longitude)::INTEGER AS x, avg(temperature) AS mean
          FROM readings WHERE latitude IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL)
    WINDOW w AS (PARTITION BY hour, y, x)
    QUALIFY count(*) OVER w >= 3
)
SELECT device_id, count(*) AS comparisons, round(avg(difference), 9) AS bias FROM offsets GROUP BY device_id
