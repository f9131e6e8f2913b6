WITH moves AS (
    SELECT device_id, lag(y) OVER w AS from_y, lag(x) OVER w AS from_x, y AS to_y, x AS to_x
    FROM (SELECT *, floor(latitude * 64)::INTEGER AS y, floor(longitude * 64)::INTEGER AS x FROM steps)
    WINDOW w AS (PARTITION BY device_id ORDER BY epoch_s)
    QUALIFY step_s <= 300 AND (from_y != to_y OR from_x != to_x)
)
SELECT from_y, from_x, to_y, to_x, count(*) AS moves, count(DISTINCT device_id) AS devices FROM moves GROUP BY ALL
