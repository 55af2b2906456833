SELECT
    node_id,
    count(*) AS reading_count,
    count(*) - count(reading_timestamp) AS missing_time,
    count(*) - count(
        consumption_mwh + generation_mwh + net_flow_mwh + voltage_kv + frequency_hz
        + power_factor + temperature_c
    ) AS missing_measure,
    count(*) FILTER (power_factor < 0.75 OR power_factor > 1) AS bad_power_factor,
    count(*) FILTER (least(consumption_mwh, generation_mwh) < 0) AS negative_energy,
    count(*) FILTER (net_flow_mwh + generation_mwh <> consumption_mwh) AS unbalanced,
    count(consumption_mwh) >= 10 AND count(DISTINCT consumption_mwh) = 1 AS is_stuck
FROM $archived_readings
GROUP BY node_id
