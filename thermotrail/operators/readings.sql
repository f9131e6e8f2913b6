-- Shared definitions for the plain SQL statements of the queries (DuckDB).
WITH
log_rows AS NOT MATERIALIZED (
    SELECT 'devices' AS source, device_id, time::VARCHAR AS time, location, temperature::DOUBLE AS temperature,
           NULL::DOUBLE AS air_pressure, NULL::DOUBLE AS height, NULL::DOUBLE AS wind_speed
    FROM devices
    UNION ALL
    SELECT 'probe_readings', device_id, time::VARCHAR, position, if(isfinite(temperature), temperature, NULL),
           if(isfinite(air_pressure), air_pressure, NULL), if(isfinite(height), height, NULL),
           if(isfinite(wind_speed), wind_speed, NULL)
    FROM probe_readings
),
-- DuckDB tolerates trailing commas and bare NaN or Infinity, which well-formed JSON does not have.
json_rows AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN json_valid(location) AND regexp_matches(location, '^\s*\{')
                 AND NOT regexp_matches(regexp_replace(location, '"([^"\\]|\\.)*"', '0', 'g'),
                                        '(?i),\s*[\]}]|nan|inf')
                THEN location END AS document,
           '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$' AS number_pattern
    FROM log_rows
),
stated_rows AS NOT MATERIALIZED (
    SELECT *,
           try_cast(regexp_extract(document ->> '$.latitude', number_pattern, 1) AS DOUBLE) AS stated_latitude,
           try_cast(regexp_extract(document ->> '$.longitude', number_pattern, 1) AS DOUBLE) AS stated_longitude
    FROM json_rows
),
decoded_rows AS NOT MATERIALIZED (
    SELECT *,
           if(regexp_full_match(time, '[0-9]{10}'), try_cast(time AS BIGINT), NULL) AS epoch_s,
           if(abs(stated_latitude) <= 90 AND abs(stated_longitude) <= 180, stated_latitude, NULL) AS latitude,
           if(abs(stated_latitude) <= 90 AND abs(stated_longitude) <= 180, stated_longitude, NULL) AS longitude
    FROM stated_rows
),
-- The angle between two positions is 2 * asin(list_distance(spot, other spot) / 2).
all_readings AS NOT MATERIALIZED (
    SELECT source, device_id, time, epoch_s, make_timestamp(epoch_s * 1000000) AS ts, location, latitude,
           longitude, temperature, air_pressure, height, wind_speed,
           if(latitude IS NULL, NULL, [cos(radians(latitude)) * cos(radians(longitude)),
                                       cos(radians(latitude)) * sin(radians(longitude)),
                                       sin(radians(latitude))]) AS spot
    FROM decoded_rows
    WHERE device_id IS NOT NULL AND epoch_s IS NOT NULL
),
all_legs AS NOT MATERIALIZED (
    SELECT *, 2 * asin(if(chord > 2, 2, chord) / 2) AS angle
    FROM (SELECT *, lag(epoch_s) OVER w AS prev_epoch_s, lag(location) OVER w AS prev_location,
                 row_number() OVER w AS ordinal, list_distance(spot, lag(spot) OVER w) AS chord
          FROM all_readings
          WINDOW w AS (PARTITION BY source, device_id
                       ORDER BY epoch_s, location NULLS FIRST, temperature NULLS FIRST))
),
all_fixes AS NOT MATERIALIZED (
    SELECT source, device_id, epoch_s, ts, latitude, longitude, spot
    FROM all_readings
    WHERE latitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, device_id, epoch_s ORDER BY latitude, longitude) = 1
),
readings AS (SELECT * REPLACE (temperature::INTEGER AS temperature) FROM all_readings WHERE source = 'devices'),
legs AS (SELECT * REPLACE (temperature::INTEGER AS temperature) FROM all_legs WHERE source = 'devices'),
legacy_legs AS (
    SELECT *, 2 * asin(if(legacy_chord > 2, 2, legacy_chord) / 2) AS legacy_angle
    FROM (SELECT *, list_distance(misplaced, lag(misplaced) OVER (PARTITION BY device_id ORDER BY ordinal))
                    AS legacy_chord
          FROM (SELECT *, if(latitude IS NULL, NULL, [cos(latitude) * cos(longitude),
                                                      cos(latitude) * sin(longitude), sin(latitude)]) AS misplaced
                FROM legs))
),
fixes AS (SELECT * FROM all_fixes WHERE source = 'devices'),
steps AS (
    SELECT *, 2 * 6371009 * asin(if(chord > 2, 2, chord) / 2) AS step_m
    FROM (SELECT *, epoch_s - lag(epoch_s) OVER w AS step_s, list_distance(spot, lag(spot) OVER w) AS chord
          FROM fixes
          WINDOW w AS (PARTITION BY device_id ORDER BY epoch_s))
),
points AS (
    SELECT device_id, epoch_s, ts, max(temperature) AS temperature
    FROM readings WHERE temperature IS NOT NULL GROUP BY ALL
),
places AS (
    SELECT device_id, date_trunc('minute', ts) AS minute, arg_min(spot, epoch_s) AS spot FROM fixes GROUP BY ALL
),
meetings AS (
    SELECT a.device_id AS device_a, b.device_id AS device_b, a.minute,
           2 * 6371009 * asin(least(list_distance(a.spot, b.spot), 2) / 2) AS distance_m
    FROM places a JOIN places b ON a.minute = b.minute AND a.device_id < b.device_id
    WHERE distance_m <= 50
),
flight_readings AS (SELECT * FROM all_readings WHERE source = 'probe_readings'),
flight_legs AS (SELECT * FROM all_legs WHERE source = 'probe_readings'),
flight_fixes AS (SELECT * FROM all_fixes WHERE source = 'probe_readings'),
samples AS (
    SELECT device_id, epoch_s, ts, max(temperature) AS temperature, max(air_pressure) AS air_pressure,
           max(height) AS height, max(wind_speed) AS wind_speed
    FROM flight_readings GROUP BY ALL
),
device_hours AS (
    SELECT device_id, unnest(generate_series(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR)) AS hour
    FROM readings GROUP BY device_id
),
reported_hours AS (
    SELECT device_id, date_trunc('hour', ts) AS hour, max(temperature)::DOUBLE AS max_temperature,
           count(temperature) AS data_points, coalesce(sum(angle), 0) * 6371009 AS distance
    FROM legs GROUP BY ALL
),
all_hours AS (
    SELECT device_id, hour, max_temperature, coalesce(data_points, 0) AS data_points,
           coalesce(distance, 0) AS distance
    FROM device_hours LEFT JOIN reported_hours USING (device_id, hour)
),
stored_rows AS (SELECT * REPLACE (make_timestamp(epoch_us(hour)) AS hour) FROM aggregated_data),
current_rows AS (
    SELECT *, count(*) OVER (PARTITION BY device_id, hour) AS versions
    FROM stored_rows WHERE hour IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY device_id, hour)
),
messages AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at,
                      make_timestamp(epoch_us(measured_at)) AS measured_at),
           epoch_us(measured_at) // 1000000 AS epoch_s,
           (epoch_us(received_at) - epoch_us(measured_at)) / 1e6 AS lag_s,
           if(abs(latitude) <= 90 AND abs(longitude) <= 180,
              [cos(radians(latitude)) * cos(radians(longitude)),
               cos(radians(latitude)) * sin(radians(longitude)), sin(radians(latitude))], NULL) AS spot
    FROM uplinks
),
valid_messages AS (
    SELECT * FROM messages WHERE device_id IS NOT NULL AND epoch_s BETWEEN 1000000000 AND 9999999999
),
reported_intervals AS (
    SELECT device_id, width_s, make_timestamp((epoch_s // width_s + 1) * width_s * 1000000) AS time_interval_end,
           min(temperature) AS min_temperature, max(temperature) AS max_temperature,
           avg(temperature) AS avg_temperature,
           min(air_pressure) AS min_pressure, max(air_pressure) AS max_pressure,
           avg(air_pressure) AS avg_pressure,
           min(height) AS min_height, max(height) AS max_height, avg(height) AS avg_height,
           min(wind_speed) AS min_wind_speed, max(wind_speed) AS max_wind_speed,
           avg(wind_speed) AS avg_wind_speed,
           sum(angle) * 6371.009 AS distance_travelled, count(DISTINCT epoch_s) AS seconds_heard
    FROM flight_legs, (VALUES (600), (3600)) AS widths(width_s)
    GROUP BY ALL
),
all_intervals AS (
    SELECT * EXCLUDE (distance_travelled, seconds_heard), coalesce(distance_travelled, 0) AS distance_travelled,
           width_s - coalesce(seconds_heard, 0) AS data_gaps, coalesce(seconds_heard, 0) < width_s AS has_gap
    FROM (SELECT device_id, width_s,
                 unnest(generate_series(min(time_interval_end), max(time_interval_end), to_seconds(width_s)))
                     AS time_interval_end
          FROM reported_intervals GROUP BY device_id, width_s)
    LEFT JOIN reported_intervals USING (device_id, width_s, time_interval_end)
)
