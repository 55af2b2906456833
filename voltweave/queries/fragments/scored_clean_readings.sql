-- The clean readings with rounded statistics, and the unrounded score "z".
WITH readings AS $clean_readings
SELECT
    reading_id,
    node_id,
    node_type,
    region,
    reading_timestamp,
    round(consumption_mwh, 3)::DOUBLE AS consumption_mwh,
    round(node_mean::DECIMAL(38, 10), 3)::DOUBLE AS mean_consumption,
    round(node_std, 3) AS std_consumption,
    round(z, 2) AS z_score,
    z
FROM $scored
