WITH triples AS (
    SELECT *, lead(step_m) OVER w AS onward_m, lead(step_s) OVER w AS onward_s,
           2 * 6371009 * asin(least(list_distance(lag(spot) OVER w, lead(spot) OVER w), 2) / 2) AS direct_m
    FROM steps
    WINDOW w AS (PARTITION BY device_id ORDER BY epoch_s)
)
SELECT device_id, ts AS time, latitude, longitude, step_m + onward_m - direct_m AS excess_m
FROM triples
WHERE step_m / step_s > 100 AND onward_m / onward_s > 100 AND direct_m / (step_s + onward_s) <= 100
