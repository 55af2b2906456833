WITH readings AS (
    SELECT
        node_id,
        count(*) AS copies,
        count(DISTINCT (
            reading_timestamp, consumption_mwh, generation_mwh, net_flow_mwh, voltage_kv,
            frequency_hz, power_factor, temperature_c, is_peak_demand, outage_flag
        )) AS versions,
        coalesce(sum(consumption_mwh), 0) AS landed,
        coalesce(arg_max_null(consumption_mwh, event_time), 0) AS latest
    FROM landed_readings
    GROUP BY node_id, reading_id
)
SELECT
    node_id,
    sum(copies)::BIGINT AS landed_rows,
    count(*) AS distinct_readings,
    count(*) FILTER (copies > 1) AS replayed_readings,
    max(copies) AS max_copies,
    count(*) FILTER (versions > 1) AS corrected_readings,
    sum(landed - latest)::DOUBLE AS excess_consumption_mwh
FROM readings
GROUP BY node_id
