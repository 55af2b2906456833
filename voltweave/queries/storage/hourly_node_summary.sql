WITH clean AS $clean_readings
SELECT * FROM $hourly_summary
