WITH seconds AS (
    SELECT device_id, epoch_s AS sample_s,
           unnest(range(epoch_s, if(next_s - epoch_s <= 60, next_s, epoch_s + 1))) AS each_s
    FROM (SELECT *, lead(epoch_s) OVER (PARTITION BY device_id ORDER BY epoch_s) AS next_s FROM samples)
),
known AS (
    SELECT *, lead(epoch_s) OVER w - epoch_s AS span_s, lead(value) OVER w - value AS change
    FROM (UNPIVOT samples ON temperature, air_pressure, height, wind_speed INTO NAME measure VALUE value)
    WINDOW w AS (PARTITION BY device_id, measure ORDER BY epoch_s)
),
drawn AS (
    SELECT device_id, measure, epoch_s + step AS each_s,
           round(if(step = 0, value, value + change * step / span_s), 9) AS value
    FROM (SELECT *, unnest(range(if(span_s <= 60, span_s, 1))) AS step FROM known)
)
SELECT device_id, make_timestamp(each_s * 1000000) AS time,
       max(value) FILTER (measure = 'temperature') AS temperature,
       max(value) FILTER (measure = 'air_pressure') AS air_pressure,
       max(value) FILTER (measure = 'height') AS height,
       max(value) FILTER (measure = 'wind_speed') AS wind_speed, each_s > sample_s AS filled
FROM seconds LEFT JOIN drawn USING (device_id, each_s)
GROUP BY ALL
