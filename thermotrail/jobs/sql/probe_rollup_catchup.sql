SELECT i.*
FROM all_intervals i
ANTI JOIN rollup_runs r
    ON r.state = 'success' AND r.width_s = i.width_s AND epoch_us(r.interval_end) = epoch_us(i.time_interval_end)
WHERE time_interval_end <= (SELECT max(ts) FROM flight_readings)
