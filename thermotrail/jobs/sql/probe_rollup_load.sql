SELECT * FROM all_intervals
