SELECT device_id, uplink_id, measured_at, temperature, latitude, longitude,
       count(*) OVER (PARTITION BY device_id) AS positions_seen
FROM valid_messages
WHERE spot IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY measured_at DESC, uplink_id) = 1
