SELECT * EXCLUDE (distance_travelled) FROM all_intervals WHERE data_gaps < width_s
