WITH readings AS (FROM power_readings)
SELECT
    reading_id,
    node_id,
    reading_timestamp,
    consumption_mwh,
    round(node_mean::DECIMAL(38, 10), 4)::DOUBLE AS node_mean,
    round(node_std, 4) AS node_std,
    round(abs(z), 2) AS z_score
FROM $scored
WHERE abs(z) > 3
ORDER BY abs(z) DESC, reading_id
