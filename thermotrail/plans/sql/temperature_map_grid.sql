SELECT cells_per_degree, floor(latitude * cells_per_degree)::INTEGER AS cell_y,
       floor(longitude * cells_per_degree)::INTEGER AS cell_x, count(*) AS readings,
       count(DISTINCT device_id) AS devices, avg(temperature) AS avg_temperature,
       max(temperature) AS max_temperature
FROM readings, (VALUES (1), (8), (64)) AS levels(cells_per_degree)
WHERE latitude IS NOT NULL
GROUP BY ALL
