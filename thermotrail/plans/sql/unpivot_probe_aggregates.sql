SELECT device_id, make_timestamp(epoch_us(time_interval_end)) AS time_interval_end,
       cell[5:] AS measure, cell[:3] AS statistic, value
FROM (UNPIVOT probe_aggregates ON COLUMNS('^(min|max|avg)_') INTO NAME cell VALUE value)
WHERE NOT isnan(value)
