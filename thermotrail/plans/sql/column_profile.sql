SELECT unnest(['device_id', 'time', 'temperature', 'location', 'latitude', 'longitude']) AS column_name,
       unnest(['string', 'timestamp', 'int', 'string', 'double', 'double']) AS data_type,
       count(*) AS row_count,
       unnest([count(device_id), count(epoch_s), count(temperature), count(location), count(latitude),
               count(longitude)]) AS non_null
FROM decoded_rows
WHERE source = 'devices'
