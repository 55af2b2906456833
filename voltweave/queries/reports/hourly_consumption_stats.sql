SELECT * FROM $hourly_stats ORDER BY node_id, year, month, day, hour
