SELECT device_id, temperature, location, time FROM devices
UNION ALL
SELECT device_id, temperature,
       CASE WHEN spot IS NOT NULL
            THEN '{"latitude": "' || latitude::DECIMAL(9, 6) || '", "longitude": "' || longitude::DECIMAL(9, 6) || '"}'
       END,
       floor(epoch(measured_at))::BIGINT::VARCHAR
FROM messages
