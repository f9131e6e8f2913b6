WITH pairs AS (
    SELECT *, lag(air_pressure) OVER w AS pressure_0, lag(height) OVER w AS height_0,
           lag(temperature) OVER w AS temperature_0
    FROM samples
    WHERE height IS NOT NULL AND temperature IS NOT NULL AND air_pressure > 0
    WINDOW w AS (PARTITION BY device_id ORDER BY epoch_s)
    QUALIFY epoch_s - lag(epoch_s) OVER w <= 60
),
crossings AS (
    SELECT *, (ln(level_pa) - ln(pressure_0)) / (ln(air_pressure) - ln(pressure_0)) AS share
    FROM pairs, unnest([92500, 85000, 70000, 50000, 30000, 20000, 10000, 5000, 1000]) AS levels(level_pa)
    WHERE pressure_0 > level_pa AND air_pressure <= level_pa
)
SELECT device_id, level_pa, ts AS time, height_0 + share * (height - height_0) AS height,
       temperature_0 + share * (temperature - temperature_0) AS temperature
FROM crossings
QUALIFY row_number() OVER (PARTITION BY device_id, level_pa ORDER BY epoch_s) = 1
