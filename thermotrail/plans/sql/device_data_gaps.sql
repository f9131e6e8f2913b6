WITH heard AS (
    SELECT device_id, (epoch_s // 600 + 1) * 600 AS end_s, count(DISTINCT epoch_s) AS seconds,
           max(least(epoch_s - prev_epoch_s - 1, epoch_s % 600)) AS longest_before,
           599 - max(epoch_s % 600) AS after_last
    FROM legs
    GROUP BY ALL
)
SELECT device_id, make_timestamp(end_s * 1000000) AS time_interval_end, 600 - coalesce(seconds, 0) AS data_gaps,
       data_gaps > 0 AS has_gap, coalesce(greatest(longest_before, after_last), 600) AS longest_gap_s
FROM (SELECT device_id, unnest(generate_series(min(end_s), max(end_s), 600)) AS end_s FROM heard GROUP BY device_id)
LEFT JOIN heard USING (device_id, end_s)
