SELECT
    * EXCLUDE (z),
    CASE
        WHEN abs(z) > 3 THEN 'CRITICAL — 3 sigma'
        WHEN abs(z) > 2 THEN 'HIGH — 2 sigma'
        ELSE 'MODERATE — 1.5 sigma'
    END AS anomaly_severity
FROM $scored_clean_readings
WHERE abs(z) > 1.5
ORDER BY abs(z) DESC, reading_id
