SELECT device_a, device_b, count(*) AS minutes, min(minute) AS first_minute, max(minute) AS last_minute,
       min(distance_m) AS closest_m
FROM meetings
GROUP BY ALL
