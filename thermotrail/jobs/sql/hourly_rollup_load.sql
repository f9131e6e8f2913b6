SELECT * FROM all_hours
