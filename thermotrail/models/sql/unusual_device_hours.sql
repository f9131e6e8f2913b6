WITH deviations AS (
    SELECT device_id, hour, max_temperature - avg(max_temperature) OVER w AS x,
           data_points - avg(data_points) OVER w AS y, distance - avg(distance) OVER w AS z
    FROM current_rows
    WHERE isfinite(max_temperature) AND data_points IS NOT NULL AND isfinite(distance)
    WINDOW w AS (PARTITION BY device_id)
),
covariance AS (
    SELECT avg(x * x) AS xx, avg(x * y) AS xy, avg(x * z) AS xz, avg(y * y) AS yy, avg(y * z) AS yz,
           avg(z * z) AS zz,
           xx * (yy * zz - yz * yz) - xy * (xy * zz - yz * xz) + xz * (xy * yz - yy * xz) AS determinant
    FROM deviations
)
SELECT device_id, hour,
       sqrt(abs((x * x * (yy * zz - yz * yz) + y * y * (xx * zz - xz * xz) + z * z * (xx * yy - xy * xy)
                 + 2 * x * y * (xz * yz - xy * zz) + 2 * x * z * (xy * yz - xz * yy)
                 + 2 * y * z * (xy * xz - xx * yz)) / determinant)) AS score
FROM deviations, covariance
WHERE determinant > 1e-12 * xx * yy * zz AND score > 4
