-- The hourly summary of a table "clean".
SELECT
    node_id,
    node_type,
    region,
    date_trunc('hour', reading_timestamp) AS hour_bucket,
    sum(consumption_mwh)::DOUBLE AS total_consumption_mwh,
    sum(generation_mwh)::DOUBLE AS total_generation_mwh,
    sum(net_flow_mwh)::DOUBLE AS total_net_flow_mwh,
    sum(power_factor)::DOUBLE / count(power_factor) AS avg_power_factor,
    sum(voltage_kv)::DOUBLE / count(voltage_kv) AS avg_voltage_kv,
    sum(frequency_hz)::DOUBLE / count(frequency_hz) AS avg_frequency_hz,
    count(*) AS reading_count,
    count(*) FILTER (outage_flag) AS outage_readings
FROM clean
GROUP BY ALL
