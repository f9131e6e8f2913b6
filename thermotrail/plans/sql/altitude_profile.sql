SELECT day, band_m, count(*) AS probes, sum(n)::BIGINT AS samples, avg(temperature) AS avg_temperature,
       avg(pressure) AS avg_pressure, avg(wind) AS avg_wind_speed, max(gust) AS max_wind_speed
FROM (SELECT ts::DATE AS day, (floor(height / 500) * 500)::INTEGER AS band_m, device_id, count(*) AS n,
             avg(temperature) AS temperature, avg(air_pressure) AS pressure, avg(wind_speed) AS wind,
             max(wind_speed) AS gust
      FROM samples WHERE height >= -500 AND height < 50000 GROUP BY ALL)
GROUP BY ALL
