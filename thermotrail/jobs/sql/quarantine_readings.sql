SELECT device_id, temperature::INTEGER AS temperature, location, time,
       CASE WHEN device_id IS NULL THEN 'no_device'
            WHEN epoch_s IS NULL THEN 'bad_time'
            WHEN location IS NULL THEN 'no_location'
            WHEN document IS NULL THEN 'bad_json'
            WHEN stated_latitude IS NULL OR stated_longitude IS NULL THEN 'bad_coordinates'
            WHEN latitude IS NULL THEN 'out_of_range' END AS reason
FROM decoded_rows
WHERE source = 'devices' AND reason IS NOT NULL
