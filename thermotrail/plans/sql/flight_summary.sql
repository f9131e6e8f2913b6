WITH heard AS (
    SELECT device_id, min(ts) AS first_heard, max(ts) AS last_heard, min(temperature) AS min_temperature,
           max(wind_speed) AS max_wind_speed
    FROM samples GROUP BY device_id
),
heights AS (
    SELECT device_id, min(epoch_s) AS first_s, arg_min(height, epoch_s) AS first_height, max(epoch_s) AS last_s,
           arg_max(height, epoch_s) AS last_height, max(height) AS peak_height,
           first(epoch_s ORDER BY height DESC, epoch_s) AS peak_s
    FROM samples WHERE height IS NOT NULL GROUP BY device_id
),
drift AS (
    SELECT device_id, 2 * 6371.009 * asin(least(list_distance(arg_min(spot, epoch_s), arg_max(spot, epoch_s)), 2) / 2)
                      AS drift_km
    FROM flight_fixes GROUP BY device_id
)
SELECT device_id, first_heard, last_heard, make_timestamp(peak_s * 1000000) AS peak_time, peak_height,
       (peak_height - first_height) / nullif(peak_s - first_s, 0) AS ascent_rate,
       (peak_height - last_height) / nullif(last_s - peak_s, 0) AS descent_rate,
       min_temperature, max_wind_speed, drift_km
FROM heard LEFT JOIN heights USING (device_id) LEFT JOIN drift USING (device_id)
