WITH RECURSIVE links AS MATERIALIZED (
    SELECT device_a, device_b FROM meetings UNION SELECT device_b, device_a FROM meetings
),
reached AS (
    SELECT DISTINCT device_id, device_id AS member FROM places
    UNION
    SELECT device_id, device_b FROM reached JOIN links ON member = device_a
)
SELECT device_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY device_id
