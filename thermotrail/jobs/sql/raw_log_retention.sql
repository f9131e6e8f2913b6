SELECT device_id, temperature, location, time
FROM legs
QUALIFY ordinal >= coalesce(max(ordinal) FILTER (WHERE ts < TIMESTAMP '2024-03-01') OVER (PARTITION BY device_id), 0)
