-- The planners' summary of a table "planned" of readings with their node's attributes.
SELECT
    region,
    node_type,
    date,
    round(sum(consumption_mwh), 4)::DOUBLE AS total_consumption_mwh,
    round(sum(generation_mwh), 4)::DOUBLE AS total_generation_mwh,
    round(sum(net_flow_mwh), 4)::DOUBLE AS net_flow_mwh,
    round(avg(power_factor)::DECIMAL(38, 13), 6)::DOUBLE AS avg_power_factor,
    count(*) FILTER (outage_flag) AS outage_count,
    round(sum(if(is_renewable, generation_mwh, 0)), 4)::DOUBLE AS renewable_generation_mwh,
    count(*) AS reading_count
FROM (
    SELECT * REPLACE (
        consumption_mwh::VARCHAR::DECIMAL(38, 12) AS consumption_mwh,
        generation_mwh::VARCHAR::DECIMAL(38, 12) AS generation_mwh,
        net_flow_mwh::VARCHAR::DECIMAL(38, 12) AS net_flow_mwh,
        power_factor::VARCHAR::DECIMAL(38, 12) AS power_factor
    )
    FROM planned
)
GROUP BY ALL
