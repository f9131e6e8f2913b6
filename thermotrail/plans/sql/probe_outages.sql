SELECT device_id, lag(ts) OVER w + INTERVAL 1 SECOND AS gap_start, ts AS gap_end,
       epoch_s - lag(epoch_s) OVER w - 1 AS missing_seconds, lag(height) OVER w AS height_before,
       height AS height_after
FROM samples
WINDOW w AS (PARTITION BY device_id ORDER BY epoch_s)
QUALIFY missing_seconds > 0
