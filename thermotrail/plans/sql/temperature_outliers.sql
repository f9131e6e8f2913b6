WITH centred AS (
    SELECT *, median(temperature::DOUBLE) OVER w AS median
    FROM points
    WINDOW w AS (PARTITION BY device_id, epoch_s // 3600)
    QUALIFY count(*) OVER w >= 10
)
SELECT device_id, ts AS time, temperature, median,
       median(abs(temperature - median)) OVER (PARTITION BY device_id, epoch_s // 3600) AS mad,
       abs(temperature - median) / greatest(mad, 1) AS score
FROM centred
QUALIFY score > 5
