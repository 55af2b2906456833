SELECT * EXCLUDE (event_time) FROM $clean_readings
