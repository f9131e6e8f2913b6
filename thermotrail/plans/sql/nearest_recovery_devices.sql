WITH latest AS (SELECT source, device_id, arg_max(spot, epoch_s) AS spot FROM all_fixes GROUP BY ALL),
pairs AS (
    SELECT p.device_id AS probe_id, d.device_id,
           2 * 6371.009 * asin(least(list_distance(p.spot, d.spot), 2) / 2) AS distance_km
    FROM latest p, latest d
    WHERE p.source = 'probe_readings' AND d.source = 'devices'
)
SELECT probe_id, (row_number() OVER (PARTITION BY probe_id ORDER BY distance_km, device_id))::INTEGER AS place,
       device_id, distance_km
FROM pairs
QUALIFY place <= 3
