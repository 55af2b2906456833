SELECT * EXCLUDE (z)
FROM $scored_clean_readings
WHERE abs(z) > 3
ORDER BY abs(z) DESC, reading_id
