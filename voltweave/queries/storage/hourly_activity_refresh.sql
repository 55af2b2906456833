SELECT
    node_id,
    date_trunc('hour', reading_timestamp) AS hour,
    sum(consumption_mwh)::DOUBLE AS total_consumption_mwh,
    sum(generation_mwh)::DOUBLE AS total_generation_mwh,
    sum(voltage_kv)::DOUBLE / count(voltage_kv) AS avg_voltage_kv,
    sum(power_factor)::DOUBLE / count(power_factor) AS avg_power_factor,
    count(*) FILTER (outage_flag) AS outage_count,
    count(*) FILTER (is_peak_demand) AS peak_demand_count,
    count(*) AS reading_count,
    CASE count(file_name) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END
        AS change_type
FROM (SELECT * FROM power_readings UNION ALL BY NAME SELECT * FROM $loaded_readings)
GROUP BY ALL
