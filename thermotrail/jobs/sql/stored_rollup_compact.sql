SELECT sha256(device_id || '|' || floor(epoch(hour))::BIGINT) AS row_key, id, device_id, hour, max_temperature,
       data_points::BIGINT AS data_points, distance, versions
FROM current_rows
