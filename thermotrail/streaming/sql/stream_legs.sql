SELECT uplink_id, device_id, measured_at, previous_id, 2 * 6371.009 * asin(if(chord > 2, 2, chord) / 2) AS distance_km
FROM (SELECT *, lag(uplink_id) OVER w AS previous_id, list_distance(spot, lag(spot) OVER w) AS chord
      FROM valid_messages
      WHERE spot IS NOT NULL AND lag_s <= 600
      WINDOW w AS (PARTITION BY device_id ORDER BY measured_at, uplink_id))
