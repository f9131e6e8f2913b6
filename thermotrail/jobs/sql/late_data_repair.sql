WITH together AS (
    SELECT device_id, epoch_s, location, temperature, spot, false AS is_new FROM readings
    UNION ALL
    (SELECT device_id, epoch_s, NULL, temperature, spot, true
     FROM valid_messages ANTI JOIN readings USING (device_id, epoch_s)
     QUALIFY uplink_id = min(uplink_id) OVER (PARTITION BY device_id, epoch_s))
),
linked AS (
    SELECT *, lag(is_new) OVER w AS follows_new, list_distance(spot, lag(spot) OVER w) AS chord
    FROM together
    WINDOW w AS (PARTITION BY device_id ORDER BY epoch_s, location NULLS FIRST, temperature NULLS FIRST)
)
SELECT device_id, make_timestamp(epoch_s // 3600 * 3600000000) AS hour, max(temperature)::DOUBLE AS max_temperature,
       count(temperature) AS data_points,
       coalesce(sum(2 * 6371009 * asin(if(chord > 2, 2, chord) / 2)), 0) AS distance,
       count(*) FILTER (is_new) AS new_readings
FROM linked
GROUP BY ALL
HAVING bool_or(is_new OR follows_new)
