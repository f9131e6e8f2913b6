SELECT device_id, (row_number() OVER (PARTITION BY device_id ORDER BY ordinal DESC))::INTEGER AS recency_rank,
       time, location, prev_location, legacy_angle * 6371 AS distance_from_previous
FROM legacy_legs
QUALIFY recency_rank <= 10
