WITH usable AS (
    SELECT device_id, epoch_us(time_interval_end) // 1000000 AS end_s, 600 - data_gaps AS weight,
           if(isfinite(COLUMNS('^(min|max|avg|distance)_')), COLUMNS('^(min|max|avg|distance)_'), NULL)
    FROM probe_aggregates
    WHERE device_id IS NOT NULL AND epoch_us(time_interval_end) % 600000000 = 0 AND data_gaps BETWEEN 0 AND 600
),
kept AS (
    SELECT * FROM usable
    QUALIFY 1 = row_number() OVER (
        PARTITION BY device_id, end_s
        ORDER BY weight DESC, min_temperature, max_temperature, avg_temperature, min_pressure, max_pressure,
                 avg_pressure, min_height, max_height, avg_height, min_wind_speed, max_wind_speed,
                 avg_wind_speed, distance_travelled)
)
SELECT device_id, make_timestamp(ceil(end_s / 3600)::BIGINT * 3600000000) AS time_interval_end,
       min(min_temperature) AS min_temperature, max(max_temperature) AS max_temperature,
       weighted_avg(avg_temperature, nullif(weight, 0)) AS avg_temperature,
       min(min_pressure) AS min_pressure, max(max_pressure) AS max_pressure,
       weighted_avg(avg_pressure, nullif(weight, 0)) AS avg_pressure,
       min(min_height) AS min_height, max(max_height) AS max_height,
       weighted_avg(avg_height, nullif(weight, 0)) AS avg_height,
       min(min_wind_speed) AS min_wind_speed, max(max_wind_speed) AS max_wind_speed,
       weighted_avg(avg_wind_speed, nullif(weight, 0)) AS avg_wind_speed,
       coalesce(sum(distance_travelled), 0) AS distance_travelled,
       (3600 - sum(weight))::BIGINT AS data_gaps, sum(weight) < 3600 AS has_gap
FROM kept
GROUP BY 1, 2
