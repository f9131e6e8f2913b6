SELECT * FROM reported_hours
