WITH held AS (
    SELECT device_id, temperature, unnest(range(epoch_s, least(next_s, epoch_s + 300))) AS each_s
    FROM (SELECT *, lead(epoch_s) OVER (PARTITION BY device_id ORDER BY epoch_s) AS next_s FROM points)
)
SELECT device_id, make_timestamp(each_s // 3600 * 3600000000) AS hour, count(*) AS covered_s,
       avg(temperature) AS avg_temperature
FROM held
GROUP BY ALL
