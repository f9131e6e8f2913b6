SELECT uplink_id, device_id,
       CASE WHEN uplink_id NOT IN (SELECT uplink_id FROM valid_messages) THEN 'invalid'
            WHEN EXISTS (FROM devices d WHERE d.device_id = m.device_id AND d.time = m.epoch_s::VARCHAR)
                THEN 'stored'
            WHEN lag_s < 0 THEN 'early'
            WHEN lag_s > 600 THEN 'late'
            ELSE 'on_time' END AS route
FROM messages m
