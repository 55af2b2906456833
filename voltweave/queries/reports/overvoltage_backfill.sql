SELECT
    window_minutes,
    time_bucket(to_minutes(window_minutes), reading_timestamp - INTERVAL 1 MICROSECOND)
        + to_minutes(window_minutes) AS window_end,
    node_id,
    sum(voltage_kv)::DOUBLE / count(voltage_kv) AS avg_voltage_kv,
    min(nominal_voltage_kv * 1.15)::DOUBLE AS overvoltage_threshold_kv,
    count(*) AS reading_count
FROM (SELECT *, unnest([1, 5]) AS window_minutes FROM $archived_readings)
JOIN grid_nodes USING (node_id)
JOIN nominal_voltages USING (node_type)
WHERE reading_timestamp IS NOT NULL AND voltage_kv IS NOT NULL
GROUP BY ALL
HAVING sum(voltage_kv - nominal_voltage_kv * 1.15) > 0
