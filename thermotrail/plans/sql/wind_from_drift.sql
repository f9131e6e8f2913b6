WITH drift AS (
    SELECT device_id, date_trunc('minute', ts) AS minute, max(epoch_s) - min(epoch_s) AS span_s,
           list_distance(arg_min(spot, epoch_s), arg_max(spot, epoch_s)) AS chord,
           radians(arg_min(latitude, epoch_s)) AS north_0, radians(arg_max(latitude, epoch_s)) AS north_1,
           radians(arg_max(longitude, epoch_s) - arg_min(longitude, epoch_s)) AS east
    FROM flight_fixes
    GROUP BY ALL
    HAVING span_s >= 30
)
SELECT device_id, minute, 2 * 6371009 * asin(least(chord, 2) / 2) / span_s AS drift_speed,
       CASE WHEN north_0 != north_1 OR east != 0
            THEN (degrees(atan2(sin(east) * cos(north_1),
                                cos(north_0) * sin(north_1) - sin(north_0) * cos(north_1) * cos(east))) + 360) % 360
       END AS bearing,
       measured_speed
FROM drift
JOIN (SELECT device_id, date_trunc('minute', ts) AS minute, avg(wind_speed) AS measured_speed
      FROM flight_readings GROUP BY ALL) USING (device_id, minute)
