SELECT scope || '_' || period AS level, if(scope = 'device', member, NULL) AS device_id,
       date_trunc(period, hour)::DATE AS period_start, count(DISTINCT member) AS devices,
       count(*) AS device_hours, max(max_temperature) FILTER (isfinite(max_temperature)) AS max_temperature,
       coalesce(sum(data_points), 0)::BIGINT AS data_points,
       coalesce(sum(distance) FILTER (isfinite(distance)), 0) AS distance
FROM (SELECT * RENAME (device_id AS member) FROM current_rows),
     (VALUES ('device'), ('fleet')) AS scopes(scope), (VALUES ('day'), ('month')) AS periods(period)
GROUP BY ALL
