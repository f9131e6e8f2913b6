WITH usual AS (
    SELECT device_id, epoch_s - prev_epoch_s AS usual_interval_s
    FROM legs
    WHERE epoch_s > prev_epoch_s
    GROUP BY device_id, usual_interval_s
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY count(*) DESC, usual_interval_s) = 1
)
SELECT device_id, count(*) AS readings, min(ts) AS first_seen, max(ts) AS last_seen,
       count(DISTINCT ts::DATE) AS active_days, usual_interval_s
FROM readings LEFT JOIN usual USING (device_id)
GROUP BY ALL
