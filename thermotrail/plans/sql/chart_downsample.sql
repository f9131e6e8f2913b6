WITH sliced AS (
    SELECT *, (100 * (epoch_s - min(epoch_s) OVER w) // (max(epoch_s) OVER w - min(epoch_s) OVER w + 1))::INTEGER
              AS slice
    FROM points
    WINDOW w AS (PARTITION BY device_id)
)
SELECT device_id, ts AS time, slice, temperature
FROM sliced
WINDOW w AS (PARTITION BY device_id, slice)
QUALIFY 1 IN (row_number() OVER (w ORDER BY epoch_s), row_number() OVER (w ORDER BY epoch_s DESC),
              row_number() OVER (w ORDER BY temperature, epoch_s),
              row_number() OVER (w ORDER BY temperature DESC, epoch_s))
