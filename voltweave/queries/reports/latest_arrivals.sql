SELECT * FROM landed_readings ORDER BY event_time DESC, reading_id LIMIT 20
