SELECT device_id, count(*) AS legs, sum(angle) * 6371 AS correct_km, sum(legacy_angle) * 6371 AS legacy_km,
       if(max(angle) > 1e-15, sum(legacy_angle) / sum(angle), NULL) AS ratio
FROM legacy_legs
WHERE angle IS NOT NULL
GROUP BY device_id
