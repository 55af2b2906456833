SELECT
    node_id,
    count(*) AS reading_count,
    if(count(DISTINCT consumption_mwh) > 1, regr_slope(consumption_mwh, temperature_c), 0)
        AS slope_mwh_per_c,
    regr_intercept(consumption_mwh, temperature_c) AS intercept_mwh,
    CASE WHEN count(DISTINCT consumption_mwh) > 1
    THEN regr_r2(consumption_mwh, temperature_c) END AS r_squared
FROM $archived_readings
WHERE node_id IS NOT NULL
    AND consumption_mwh IS NOT NULL
    AND temperature_c IS NOT NULL
    AND NOT outage_flag
GROUP BY node_id
HAVING count(*) >= 10 AND count(DISTINCT temperature_c) >= 2
