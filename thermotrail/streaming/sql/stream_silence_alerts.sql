SELECT device_id, last_heard, lead(last_heard) OVER (PARTITION BY device_id ORDER BY last_heard) AS resumed_at
FROM (SELECT DISTINCT device_id, received_at AS last_heard FROM messages WHERE device_id IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM messages)) > last_heard + INTERVAL 300 SECOND
