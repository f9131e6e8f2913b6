WITH RECURSIVE dense AS MATERIALIZED (
    SELECT floor(latitude * 1024)::INTEGER AS y, floor(if(longitude = 180, -180, longitude) * 1024)::INTEGER AS x,
           count(*) AS n
    FROM fixes
    GROUP BY ALL
    HAVING n >= 30
),
reached AS (
    SELECT y AS cell_y, x AS cell_x, n AS fixes, y, x, n FROM dense
    UNION
    SELECT cell_y, cell_x, fixes, d.y, d.x, d.n
    FROM reached r JOIN dense d ON d.y BETWEEN r.y - 1 AND r.y + 1 AND abs(d.x - r.x) IN (0, 1, 360 * 1024 - 1)
)
SELECT cell_y, cell_x, fixes, min(y) AS hotspot_y, first(x ORDER BY y, x) AS hotspot_x,
       count(*) AS hotspot_cells, sum(n)::BIGINT AS hotspot_fixes
FROM reached
GROUP BY ALL
