SELECT day, (row_number() OVER (PARTITION BY day ORDER BY distance DESC, device_id))::INTEGER AS place,
       device_id, distance, distance / sum(distance) OVER (PARTITION BY day) AS share
FROM (SELECT hour::DATE AS day, device_id, sum(distance) AS distance
      FROM current_rows WHERE isfinite(distance) AND distance > 0 GROUP BY ALL)
QUALIFY place <= 10
