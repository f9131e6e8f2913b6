SELECT device_id, ts AS time, angle * 6371.009 AS distance FROM legs
