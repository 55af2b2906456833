-- The five-minute windows in which a node's mean voltage is over its limit.
SELECT
    time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
    node_id,
    node_type,
    sum(voltage_kv)::DOUBLE / count(voltage_kv) AS avg_voltage_kv,
    min(nominal_voltage_kv)::DOUBLE AS nominal_voltage_kv,
    min(v.nominal_voltage_kv * 1.15)::DOUBLE AS overvoltage_threshold_kv
FROM $landed_messages
JOIN nominal_voltages AS v USING (node_type)
GROUP BY ALL
HAVING sum(voltage_kv - v.nominal_voltage_kv * 1.15) > 0
