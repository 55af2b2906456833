WITH readings AS (FROM power_readings)
SELECT count(*) AS anomaly_count FROM $scored WHERE abs(z) > 3
