WITH windowed AS (
    SELECT
        *,
        date_trunc('minute', event_time - INTERVAL 1 MICROSECOND) + INTERVAL 1 MINUTE AS window_end
    FROM $landed_messages
),
generation AS (
    SELECT
        window_end,
        region,
        sum(generation_mwh) AS total,
        coalesce(sum(generation_mwh) FILTER (is_renewable), 0) AS renewable
    FROM windowed
    GROUP BY ALL
)
SELECT
    'overvoltage' AS output_name,
    window_end,
    node_id AS subject,
    sum(voltage_kv)::DOUBLE / count(voltage_kv) AS measure,
    min(nominal_voltage_kv * 1.15)::DOUBLE AS base,
    NULL::DOUBLE AS renewable_pct
FROM windowed
JOIN nominal_voltages USING (node_type)
GROUP BY window_end, node_id
HAVING sum(voltage_kv - nominal_voltage_kv * 1.15) > 0
UNION ALL
SELECT
    'peak', window_end, region, sum(consumption_mwh)::DOUBLE, min(total_capacity_mw * 0.8)::DOUBLE, NULL
FROM windowed
JOIN region_capacity USING (region)
GROUP BY window_end, region
HAVING sum(consumption_mwh) > min(total_capacity_mw * 0.8)
UNION ALL
SELECT
    'renewable',
    window_end,
    region,
    renewable::DOUBLE,
    total::DOUBLE,
    if(total > 0, round((100 * renewable / total)::DECIMAL(38, 10), 2), 0)::DOUBLE
FROM generation
