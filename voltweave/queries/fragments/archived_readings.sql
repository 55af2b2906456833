-- Each reading of the archive once.
SELECT DISTINCT * FROM power_readings
