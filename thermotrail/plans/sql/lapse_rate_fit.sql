SELECT device_id, count(*) AS samples, -1000 * regr_slope(temperature, height) AS lapse_rate,
       regr_intercept(temperature, height) AS sea_level_temperature,
       if(min(temperature) < max(temperature), corr(temperature, height) ** 2, NULL) AS r_squared
FROM samples
WHERE temperature IS NOT NULL AND height BETWEEN 0 AND 11000
GROUP BY device_id
HAVING count(*) >= 30 AND min(height) < max(height)
