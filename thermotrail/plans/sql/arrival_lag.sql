SELECT date_trunc('hour', received_at) AS hour, count(*) AS uplinks, quantile_cont(lag_s, 0.5) AS median_lag_s,
       quantile_cont(lag_s, 0.95) AS p95_lag_s, max(lag_s) AS max_lag_s, count(*) FILTER (lag_s < 0) AS early,
       count(*) FILTER (measured_at < newest_before) AS out_of_order
FROM (SELECT *, max(measured_at) OVER (PARTITION BY device_id ORDER BY epoch_us(received_at)
                                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
      FROM valid_messages)
GROUP BY ALL
