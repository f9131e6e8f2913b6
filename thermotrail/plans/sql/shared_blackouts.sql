WITH aloft AS (
    SELECT device_id, unnest(generate_series(min(epoch_s), max(epoch_s))) AS epoch_s FROM samples GROUP BY device_id
),
dark AS (
    SELECT epoch_s, count(*) - count(ts) AS silent, epoch_s - row_number() OVER (ORDER BY epoch_s) AS run
    FROM aloft LEFT JOIN samples USING (device_id, epoch_s)
    GROUP BY epoch_s
    HAVING silent >= 2 AND 2 * silent > count(*)
)
SELECT make_timestamp(min(epoch_s) * 1000000) AS blackout_start,
       make_timestamp((max(epoch_s) + 1) * 1000000) AS blackout_end,
       count(*) AS seconds, max(silent) AS peak_silent, sum(silent)::BIGINT AS lost_readings
FROM dark
GROUP BY run
HAVING count(*) >= 10
