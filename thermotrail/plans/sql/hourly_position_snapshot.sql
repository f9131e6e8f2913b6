WITH candidates AS (
    SELECT *, unnest(generate_series((epoch_s + 3599) // 3600 * 3600, epoch_s + 21600, 3600)) AS as_of_s FROM fixes
)
SELECT make_timestamp(as_of_s * 1000000) AS as_of, device_id, ts AS fix_time, latitude, longitude,
       as_of_s - epoch_s AS age_s
FROM candidates
WHERE as_of_s <= (SELECT max(epoch_s) FROM fixes)
QUALIFY epoch_s = max(epoch_s) OVER (PARTITION BY device_id, as_of_s)
